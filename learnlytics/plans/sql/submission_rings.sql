WITH RECURSIVE sent AS (SELECT DISTINCT class_id, activity_id, user_id, submit_time FROM student_works WHERE submit_time IS NOT NULL),
links AS (
  SELECT a.class_id, a.user_id, b.user_id AS partner
  FROM sent a JOIN sent b ON a.class_id = b.class_id AND a.activity_id = b.activity_id AND a.user_id <> b.user_id
    AND abs(date_diff('microsecond', a.submit_time, b.submit_time)) <= 3600000000
  GROUP BY ALL HAVING count(DISTINCT a.activity_id) >= 2),
reach AS (
  SELECT class_id, user_id, partner AS member FROM links
  UNION
  SELECT r.class_id, r.user_id, l.partner FROM reach r JOIN links l ON r.class_id = l.class_id AND r.member = l.user_id)
SELECT class_id, user_id, min(member) AS ring_id, count(*) AS ring_size,
  (SELECT count(*) FROM links l WHERE l.class_id = r.class_id AND l.user_id = r.user_id) AS partners
FROM reach r GROUP BY class_id, user_id
