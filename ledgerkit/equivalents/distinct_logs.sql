SELECT DISTINCT *, log_index AS evt_index,
    list_count([topic1, topic2, topic3, topic4]) AS topic_count
FROM evm_logs
