"""Normalise text into token templates with typed placeholders for numbers, names and units.

"Tom ran 5 km" and "Mary Jane ran twelve miles" both become ``<name> ran <number> <unit>``. Case,
punctuation and whitespace are ignored. A name is up to three consecutive capitalised words that
aren't in the lists below. Implemented entirely with native Spark expressions.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zip_with,
)


class Placeholder(IntEnum):
    """Placeholder codes used in templates. Literal words are encoded as their 64-bit hash."""

    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, weight, volume, time, money and ratio: regular nouns, then other forms.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee peso degree
""".split()
_UNIT_FORMS = """
    mm cm km inch inches foot feet ft mg kg oz lb lbs ml sec min hr hrs mph kph yen yuan percent
    $ € £ ¥ % °
""".split()
UNITS = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_UNIT_FORMS]
# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = """
    an the this that these those there it its we you they their our your my if when while after
    before then and but or so as at by for from in of on to with each every all some no not how
    what which who why where is are was were be do does did can could will would should has have
    find calculate compute solve determine suppose given let question answer
""".split()

_RESERVED_WORDS = [*NUMBER_WORDS, *UNITS, *PRONOUNS]
_NON_NAME_PATTERN = "|".join(
    word.capitalize() for word in _RESERVED_WORDS + SENTENCE_STARTERS if word.isalpha()
)
_CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NAME_PATTERN = (
    rf"(?!(?:{_NON_NAME_PATTERN})(?![\p{{L}}\p{{M}}])){_CAPITALISED_PATTERN}"
)
_MULTIWORD_NAME_PATTERN = (
    rf"(?={_CAPITALISED_PATTERN} \p{{Lu}}){_NAME_PATTERN}(?: {_NAME_PATTERN}){{1,2}}"
)
_TOKEN_PATTERN = rf"{_MULTIWORD_NAME_PATTERN}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,][0-9]++){{0,6}}|[$€£¥%°]"


def _encode_token(token: Column, word: Column) -> Column:
    reserved_code = (
        when(word.isin(NUMBER_WORDS), Placeholder.NUMBER.value)
        .when(word.isin(PRONOUNS), Placeholder.PRONOUN.value)
        .otherwise(Placeholder.UNIT.value)
    )
    is_name = (
        (token != word) & token.rlike(r"^\p{Lu}\p{Ll}") & ~word.isin(SENTENCE_STARTERS)
    )
    return (
        when(word.isin(_RESERVED_WORDS), reserved_code)
        .when((word >= "0") & (word < ":"), Placeholder.NUMBER.value)
        .when(is_name, Placeholder.NAME.value)
        .otherwise(xxhash64(word))
    )


def is_literal(code: Column) -> Column:
    return ~code.between(min(Placeholder).value, max(Placeholder).value)


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lowercased tokens) and ``template`` (their codes)."""
    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _encode_token))
        .drop("text", "tokens")
    )
