-- The exact Jaccard similarity of all documents that share a four-word shingle.
with recursive split as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
shingles as (
    select distinct doc_id, concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]) as run
    from (select *, unnest(range(1, greatest(len(words) - 2, 2))) as i from split where words <> [])
),
sizes as (
    select doc_id, count(run) as size from documents left join shingles using (doc_id) group by all
),
links as (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as common
        from shingles as a
        join shingles as b using (run)
        group by all
    )
    join sizes as a on a.doc_id = one
    join sizes as b on b.doc_id = other
    where 100 * common >= 80 * (a.size + b.size - common)
),
reached as (
    select doc_id, doc_id as origin from documents
    union
    select other, origin from reached join links on one = doc_id where origin < other
)
select doc_id, size as n_shingles, min(origin) as component_id, doc_id = component_id as kept
from reached
join sizes using (doc_id)
group by doc_id, size
