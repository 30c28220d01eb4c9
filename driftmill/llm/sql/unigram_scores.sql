-- The columns of language model scoring that depend on the counts of single tokens alone.
WITH RECURSIVE checksum(doc_id, step, state) AS (
    -- CRC-32 of the id's digits, one bit per step.
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(state >> 1,
        3988292384 * (xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksum WHERE step < 8 * length(doc_id::VARCHAR)
),
folds AS (
    SELECT doc_id, xor(arg_max(state, step), 4294967295) % 7 = 2 AS held_out
    FROM checksum GROUP BY doc_id
),
tokens AS (
    -- No word is empty, so the empty text can stand for the end.
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
