-- uses: user_versions
SELECT user_id, username, name, email, phone, address, gender, job, created_at FROM user_versions WHERE preference = 1
