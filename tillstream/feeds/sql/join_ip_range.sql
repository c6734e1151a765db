SELECT topic, partition_id, msg_offset, ip, ip_num, province, amount FROM located_sales
