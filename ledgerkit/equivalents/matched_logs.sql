SELECT *, @words(data) AS word FROM distinct_logs JOIN abi_events USING (topic1, topic_count)
