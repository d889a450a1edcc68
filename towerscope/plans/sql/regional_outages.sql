-- Windows still open at the end of the stream (ending later than the last
-- valid event time minus the 10 s disorder) are not emitted yet.
SELECT * FROM outages
WHERE window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
