"""DuckDB SQL reference implementations of the text queries, for cross-checking on small tables."""

from string import ascii_lowercase, ascii_uppercase

# Compares shingles as strings, without hashing, bitmaps or pruning.
SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT row_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) shingle
    FROM placed
    WINDOW w AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 0)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_id AS one, b.row_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.row_id != b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_id, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_id
)
SELECT doc_id, (SELECT count(*) FROM members m WHERE m.row_id = t.row_id) AS n_shingles,
    (SELECT min(r.doc_id) FROM reached r WHERE r.row_id = t.row_id) AS component_id
FROM texts t
"""

ROTATED_DIALOGUES_SQL = r"""
WITH messages AS (
    SELECT DISTINCT conv_id, turn::BIGINT AS turn, role, coalesce(text, '') AS said
    FROM conversations
), participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM messages WHERE role != 'system'
), rendered AS (
    SELECT m.*, perspective,
        regexp_replace(coalesce(role, 'unknown'), '[^\p{L}\p{M}\p{N}.-]', '_', 'g') AS safe_name,
        '<|im_start|>' || CASE WHEN role = perspective THEN 'assistant'
            WHEN role = 'system' THEN 'system'
            ELSE 'user name=' || safe_name END || chr(10) AS heading,
        said || '<|im_end|>' AS body
    FROM messages m LEFT JOIN participants p ON m.conv_id IS NOT DISTINCT FROM p.conv_id
), placed AS (
    SELECT *, (sum(length(heading || body) + 1) OVER so_far - 1)::BIGINT AS body_end
    FROM rendered
    WINDOW so_far AS (PARTITION BY conv_id, perspective ORDER BY turn, role NULLS FIRST, said)
)
SELECT conv_id, perspective, 0::BIGINT AS part, count(*) AS n_messages,
    string_agg(heading || body || chr(10), '' ORDER BY body_end) AS text,
    coalesce(list({'start': body_end - length(body), 'end': body_end} ORDER BY body_end)
        FILTER (role = perspective), []) AS loss_spans
FROM placed GROUP BY conv_id, perspective
"""

# Counts every n-gram of up to four words, without pruning by the counts of shorter n-grams.
COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), placed AS (
    SELECT piece, lang, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT *, row_number() OVER () AS piece FROM pieces)
), runs AS (
    SELECT lang, word, word || ' ' || lead(word) OVER w AS two,
        two || ' ' || lead(word, 2) OVER w AS three, three || ' ' || lead(word, 3) OVER w AS four
    FROM placed WINDOW w AS (PARTITION BY piece ORDER BY place)
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([word, two, three, four]) AS phrase FROM runs)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 30
), inside AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, f
    FROM frequent, range(1, 4) firsts(first), range(2, 5) lasts(last)
    WHERE last <= len(words) AND last - first + 1 BETWEEN 2 AND len(words) - 1
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM frequent c, range(1, 4) places(k)
    WHERE k < len(words) AND NOT EXISTS (
        FROM inside i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.f >= 80 * c.f)
), scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
        (2000000 * a::HUGEINT // (h.f + t.f))::BIGINT AS score
    FROM cuts c JOIN frequent h ON (h.lang, h.phrase) = (c.lang, head)
        JOIN frequent t ON (t.lang, t.phrase) = (c.lang, rest)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

# Compares all pairs of vectors. Assumes unique ids and vectors of equal dimension.
COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS start FROM embeddings
    UNION
    SELECT other, start FROM reached JOIN links ON one = vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(start) AS component_id, vec_id = min(start) AS kept
FROM reached GROUP BY vec_id
"""
