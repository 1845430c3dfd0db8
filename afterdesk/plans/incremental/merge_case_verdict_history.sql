WITH stated AS (
    SELECT * FROM (SELECT DISTINCT txn_id, exported_at, card_state, fraud_flag FROM crm_cases)
    WHERE txn_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY txn_id, exported_at) = 1
), changed AS (
    SELECT * FROM stated
    QUALIFY [card_state, fraud_flag] IS DISTINCT FROM
        lag([card_state, fraud_flag]) OVER (PARTITION BY txn_id ORDER BY exported_at)
)
SELECT txn_id, CAST(row_number() OVER in_time AS INTEGER) AS version, card_state, fraud_flag,
    exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM changed
WINDOW in_time AS (PARTITION BY txn_id ORDER BY exported_at)
