-- Day-over-day change of the current volume; a gap is not bridged.
SELECT t.metric_date,
       t.total_current::BIGINT AS today,
       y.total_current::BIGINT AS yesterday,
       CASE WHEN y.total_current IS NOT NULL
            THEN abs(t.total_current - y.total_current)::DOUBLE / greatest(1, y.total_current)::DOUBLE
       END AS drift,
       CASE WHEN y.total_current IS NULL THEN 'skip'
            WHEN abs(t.total_current - y.total_current)::DOUBLE / greatest(1, y.total_current)::DOUBLE > 0.5
            THEN 'fail' ELSE 'pass' END AS status
FROM dq_daily_metrics t
LEFT JOIN dq_daily_metrics y ON y.metric_date = t.metric_date - INTERVAL 1 DAY
