SELECT 'order-log' AS topic, NULL::VARCHAR AS msg_key, line AS payload FROM order_log_lines
