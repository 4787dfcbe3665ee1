-- uses: silver_users
SELECT user_id, name, username, email, phone, gender, address, job, created_at FROM silver_users
