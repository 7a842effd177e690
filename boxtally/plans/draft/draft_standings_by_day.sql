with days as (select distinct scraped_date as as_of from chart_snapshots where release_year = 2025),
counted as (
    select as_of, name, coalesce(revenue, 0) * multiplier::double as score
    from {{box_office_mart}}
    join days on coalesce(loaded_date, '-infinity') <= as_of
    where name <> '' and isfinite(multiplier)
    qualify row_number() over (
        partition by as_of, name, title
        order by loaded_date desc nulls last, revenue desc nulls last, multiplier desc
    ) = 1
)
select
    as_of, name,
    count(*) as titles,
    sum(score order by score) as total_score,
    rank() over (partition by as_of order by total_score desc) as standing
from counted
group by as_of, name
