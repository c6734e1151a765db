"""IPv4 address parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when

ADDRESS_BITS = 32
MAX_ADDRESS = 2**ADDRESS_BITS - 1

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ADDRESS_PATTERN = (
    rf"^{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def ip_to_long(ip: Column) -> Column:
    """Convert a dotted IPv4 address to a long, or null unless it has four octets from 0 to 255.

    Octets with leading zeros are parsed as decimal, so ``010.0.0.1`` equals ``10.0.0.1``.
    """
    ip_num = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(ip, ".", position), ".", -1)
        ip_num = ip_num * 256 + octet.try_cast("long")
    return when(ip.rlike(_ADDRESS_PATTERN), ip_num)
