SELECT line_id, time_text, event_time, epoch_ms(event_time) AS event_millis,
       strftime(event_time, '%Y/%m/%d') AS day_path
FROM timed_lines
