-- Event-time range of generation rows newer than the watermark, widened by 28 days.
SELECT count(*) AS changed_rows, min(ts) - INTERVAL 28 DAY AS window_start, max(ts) AS window_end, max(update_time) AS next_watermark
FROM generation_rows WHERE update_time > TIMESTAMPTZ '2025-11-20 00:00:00+00'
