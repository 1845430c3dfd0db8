WITH typed AS (
    SELECT pan, txn_id, lpad(txn_id::TEXT, 11, '0') AS digits FROM statuses_without_case
), meant AS (
    SELECT masked_pan, txn_id, lpad(txn_id::TEXT, 11, '0') AS digits
    FROM cases_without_status WHERE txn_id BETWEEN 0 AND 99999999999
)
SELECT t.pan, t.txn_id AS typed_txn_id, m.txn_id AS case_txn_id,
    coalesce(bool_or(right(m.masked_pan, 4) = right(t.pan, 4)), false) AS card_agrees
FROM typed t JOIN meant m ON hamming(t.digits, m.digits) <= 2
WHERE hamming(t.digits, m.digits) = 1 OR list_contains(
    [
        left(t.digits, i - 1) || t.digits[i + 1] || t.digits[i] || substr(t.digits, i + 2)
        FOR i IN range(1, 11)
    ],
    m.digits
)
GROUP BY ALL
