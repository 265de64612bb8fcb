"""DuckDB reference SQL for the text queries. For model-based queries, it covers only the model-independent output."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_GROUPS = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
       row_number() over (copies order by doc_id desc nulls last) = 1 as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
"""

WORDS_OUTSIDE_REPEATS = f"""
with texts as materialized (select row_number() over () as row, doc_id, {_WORDS} as words from documents),
placed as (select row, generate_subscripts(words, 1) as place, unnest(words) as word, len(words) as size from texts),
windows as (
    select *, if(place + 34 <= size, md5(string_agg(word, ' ') over ahead), null) as passage
    from placed
    window ahead as (partition by row order by place rows between current row and 34 following)
),
starts as (select *, count(passage) over (partition by passage) > 1 as repeats from windows),
covered as (select *, bool_or(repeats) over (partition by row order by place rows 34 preceding) as gone from starts),
edges as (select *, gone and not lag(gone, 1, false) over (partition by row order by place) as opens from covered)
select doc_id, count(word) as n_words, count(*) filter (gone) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256,
       count(*) filter (opens) as n_passages
from texts left join edges using (row)
group by row, doc_id
"""

# DuckDB has no built-in crc32, so it must be registered on the connection.
WORD_COUNT_SCORES = f"""
with texts as (
    select doc_id, {_LOWERED.format("text")} as text, crc32(doc_id::varchar) % 7 = 2 as held_out from documents
),
tokens as (select doc_id, held_out, unnest({_WORDS} || [' ']) as token from texts),
counts as (select token, count(*) as n from tokens where not held_out group by token)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known,
       (select sum(n) from counts)::bigint as train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (select sum(n) + count(*) + 1 from counts))) as base_score
from tokens left join counts using (token)
group by doc_id, held_out
"""

MATCHING_URL_RULES = f"""
with rules(verdict, site, start) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts as (
    select page_id, {_LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, arg_max(site || start, length(site || start)) as rule,
       arg_max(verdict, length(site || start)) as verdict
from parts left join rules on ends_with('.' || host, '.' || site) and starts_with(path, start)
group by page_id, host, path
"""
