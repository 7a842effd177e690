with picks as (
    select distinct try_cast(overall_pick as bigint) as pick_no, drafter_name, movie
    from draft_picks
    where regexp_full_match(overall_pick, '[0-9]{1,18}')
)
select
    pick_no,
    count(*) as picks,
    greatest(pick_no - lag(pick_no, 1, 0) over (order by pick_no) - 1, 0) as missing_before
from picks
group by pick_no
qualify count(*) > 1 or missing_before > 0
