WITH delivered AS (
    SELECT partition_id, msg_offset, count(*) AS copies,
           lag(msg_offset) OVER offsets AS before, lag(count(*)) OVER offsets AS copies_before
    FROM order_messages
    GROUP BY 1, 2
    WINDOW offsets AS (PARTITION BY partition_id ORDER BY msg_offset)
), repeated AS (
    SELECT *, max(if(before = msg_offset - 1 AND copies_before > 1, NULL, msg_offset))
                  OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run_start
    FROM delivered
    WHERE copies > 1
)
SELECT partition_id, run_start AS first_offset, max(msg_offset) AS last_offset, 'repeated' AS kind,
       count(*) AS offsets, sum(copies - 1)::BIGINT AS extra_rows
FROM repeated
GROUP BY 1, 2
UNION ALL
SELECT partition_id, before + 1, msg_offset - 1, 'lost', msg_offset - before - 1, 0
FROM delivered
WHERE msg_offset > before + 1
