-- uses: decoded_messages
SELECT DISTINCT * FROM decoded_messages
