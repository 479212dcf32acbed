WITH shares AS (
    SELECT *,
        sum(to_buy) OVER glass - (sum(spare) OVER senders - spare) AS still_wanted,
        sum(spare) OVER glass - (sum(to_buy) OVER receivers - to_buy) AS still_offered
    FROM purchase_plan
    WINDOW
        glass AS (PARTITION BY glass_name),
        senders AS (PARTITION BY glass_name ORDER BY spare DESC, bar_id),
        receivers AS (PARTITION BY glass_name ORDER BY to_buy DESC, bar_id)
)
SELECT bar_id, glass_name,
    greatest(least(spare, still_wanted), 0)::BIGINT AS to_send,
    greatest(least(shares.to_buy, still_offered), 0)::BIGINT AS to_receive,
    shares.to_buy - to_receive AS to_buy
FROM shares
WHERE to_send > 0 OR shares.to_buy > 0
