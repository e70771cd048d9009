SELECT email, count(*) AS n_records
FROM users
GROUP BY email
HAVING count(email) > 1
