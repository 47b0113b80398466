WITH usable AS (
    SELECT row_no, tokens, label
    FROM train_sequences
    WHERE label IN (0, 1) AND len(tokens) = 40 AND list_count(tokens) = 40
        AND list_min(tokens) >= 0 AND list_max(tokens) < 6000
),
placed AS (
    SELECT row_no, label, tokens[place] AS word, tokens[place + 1] AS next_word
    FROM usable, range(1, 41) AS places(place)
),
held AS (
    SELECT row_no, label, word, NULL::BIGINT AS next_word FROM placed WHERE word > 0
    UNION
    SELECT row_no, label, word, next_word FROM placed WHERE word > 0 AND next_word > 0
),
counts AS (
    SELECT word, next_word, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM held
    GROUP BY word, next_word
),
sizes AS (
    SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives FROM usable
)
SELECT word, next_word, n_positive, n_negative,
    ln((n_positive + 0.5) / (positives - n_positive + 0.5))
        - ln((n_negative + 0.5) / (negatives - n_negative + 0.5)) AS log_odds_ratio
FROM counts, sizes
