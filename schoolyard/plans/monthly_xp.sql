-- XP and awards per month and block.
SELECT strftime(c.date, '%Y-%m') AS month,
       nullif(regexp_extract(c.task, '(?s)^(.+?)[0-9]', 1), '') AS block,
       CAST(sum(x.xp_amount) AS BIGINT) AS xp, CAST(count(*) AS BIGINT) AS awards
FROM xp x JOIN checks c ON c.id = x.check_id GROUP BY 1, 2
