SELECT partition_id, (msg_offset - (msg_offset % 20 + 20) % 20) // 20 AS batch_no,
       count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       min(broker_time) AS opened_at, max(broker_time) AS closed_at, messages = 20 AS is_full
FROM order_messages
GROUP BY 1, 2
