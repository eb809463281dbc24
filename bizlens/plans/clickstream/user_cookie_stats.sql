-- Users, cookies and mean cookies per user.
SELECT count(DISTINCT user_id) AS users, count(DISTINCT cookie_id) AS cookies, count(DISTINCT cookie_id) / count(DISTINCT user_id) AS avg_cookies_per_user FROM web_users
