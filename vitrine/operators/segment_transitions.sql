-- Producers moving between segments from one calendar month to the next.
SELECT a.segment AS from_segment, b.segment AS to_segment, count(*) AS producers
FROM segment_history a JOIN segment_history b
  ON a.user_id = b.user_id
 AND strptime(b.month_key || '-01', '%Y-%m-%d') = strptime(a.month_key || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH
GROUP BY a.segment, b.segment
