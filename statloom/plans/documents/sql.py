"""DuckDB reference queries that define the expected output of the document jobs."""

_COUNTS_CTE = r"""counts as (
    select doc_id, word, count(*) as n
    from (select doc_id, unnest(regexp_extract_all(lower(text), '\pL+')) as word from documents) group by all
)"""

BAG_OF_WORDS = (
    f"with {_COUNTS_CTE} from counts qualify count(*) over (partition by word) >= 5"
)

WORD_COUNT_BAYES = f"""
with {_COUNTS_CTE}, training as (select doc_id, toxic from documents join labels using (doc_id) where toxic in (0, 1)),
usage as (
    select word, sum(n) filter (toxic = 1) as bad, sum(n) filter (toxic = 0) as good
    from counts join training using (doc_id) group by word having bad > 0 and good > 0
), weights as (select word, ln((bad / sum(bad) over ()) / (good / sum(good) over ())) as weight from usage),
evidence as (select doc_id, sum(n) as n, sum(n * weight) as weight from counts join weights using (word) group by all),
scored as (
    select doc_id, coalesce(n, 0)::bigint as n_words,
           coalesce(weight, 0)
           + (select ln(nullif(sum(toxic), 0) / nullif(sum(1 - toxic), 0)) from training) as log_odds
    from documents left join evidence using (doc_id)
)
select *, log_odds > ln(5) as flagged from scored
"""
