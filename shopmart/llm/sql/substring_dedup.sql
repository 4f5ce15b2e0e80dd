-- Every run of 20 words spelled out, and ranked among its equals by where it starts.
with split as (
    select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from documents
),
runs as (
    select *, string_agg(word, ' ') over ahead as run, count(*) over ahead as run_words
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
    window ahead as (partition by doc_id order by place rows between current row and 19 following)
),
ranked as (
    select *, run_words = 20 and rank() over (partition by run order by doc_id, place) > 1 as again
    from runs
),
judged as (
    select *, bool_or(again) over (partition by doc_id order by place rows 19 preceding) as removed
    from ranked
)
select
    doc_id,
    count(word) as n_words,
    count(word) filter (removed) as n_removed,
    sha256(ifnull(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents
left join judged using (doc_id)
group by doc_id
