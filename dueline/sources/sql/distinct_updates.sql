-- Each update once, with its times as plain UTC timestamps.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM issue_updates
