with titles as (select title, revenue from {{title_revenue}} where title <> ''),
picks as (
    select distinct try_cast(overall_pick as bigint) as pick_no, drafter_name, movie
    from draft_picks
    where regexp_full_match(overall_pick, '[0-9]{1,18}')
),
pool as (select *, (select min(pick_no) from picks where movie = title) as taken_at from titles)
select
    p.*,
    own.revenue as picked_revenue,
    first(pool.title order by pool.revenue desc, pool.title) as best_title,
    max(pool.revenue) as best_revenue
from picks p
left join titles own on own.title = p.movie
left join pool on coalesce(pool.taken_at, 1e18::bigint) >= p.pick_no
group by all
