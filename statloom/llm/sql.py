"""Brute-force DuckDB reference queries that give the expected output of the corpus jobs in tests."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as w from documents
), shingles as (
    select distinct doc_id, shingle from (
        select doc_id, unnest([array_to_string(w[i:i + 1], ' ') for i in range(1, greatest(len(w), 2))]) as shingle
        from split where len(w) > 0
    )
), sizes as (
    select doc_id, count(shingle) as n from split left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as src, b.doc_id as dst, count(*) as n from shingles a join shingles b using (shingle) group by all
), links as (
    select src, dst from shared join sizes a on a.doc_id = src join sizes b on b.doc_id = dst
    where 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, other) as (
    select doc_id, doc_id from sizes union select doc_id, dst from reached join links on src = other
)
select doc_id, n as n_shingles, min(other) as component_id, min(other) = doc_id as kept
from sizes join reached using (doc_id) group by doc_id, n
"""

REPEATED_PASSAGE_REMOVAL = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as w from documents
), windows as (
    select doc_id, unnest(range(1, len(w) - 48)) as i,
        unnest([array_to_string(w[j:j + 49], ' ') for j in range(1, len(w) - 48)]) as passage
    from split
), repeated as (
    select doc_id, i from windows qualify doc_id > min(doc_id) over (partition by passage)
), covered as (
    select distinct doc_id, i from (select doc_id, unnest(range(i, i + 50)) as i from repeated)
), kept as (
    select doc_id, count(*) as n, string_agg(word, ' ' order by i) as text
    from (select doc_id, unnest(range(1, len(w) + 1)) as i, unnest(w) as word from split)
    anti join covered using (doc_id, i)
    group by doc_id
)
select doc_id, len(w) as n_words, len(w) - coalesce(n, 0) as n_removed, sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = rf"""
with split as (
    select doc_id, {_NORMALIZED_WORDS} as w from documents
), items as (
    select item_id, {_NORMALIZED_WORDS} as w, least(len(w), 13) as n from benchmark
), grams as (
    select item_id, n, unnest([array_to_string(w[j:j + n - 1], ' ') for j in range(1, len(w) - n + 2)]) as gram
    from items where n > 0
), windows as (
    select doc_id, unnest(range(1, len(w) - n + 2)) as i,
        unnest([array_to_string(w[j:j + n - 1], ' ') for j in range(1, len(w) - n + 2)]) as gram
    from split, (select distinct n from grams)
), hits as (
    select doc_id, item_id::varchar as item, unnest(range(i, i + n)) as place from windows join grams using (gram)
), found as (
    select doc_id, len(any_value(w)) as n_words, count(distinct place) as n_hit, count(distinct item) as n_items,
        sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256
    from split left join hits using (doc_id) group by doc_id
)
select *, n_hit > 0 and 20 * n_hit >= n_words as contaminated from found
"""
