with entered as (
    select title, count(*) as manual_rows, max(revenue) as manual_revenue
    from {{manual_adds_typed}}
    group by title
),
scraped as (
    select
        title,
        count(*) as replaced_rows,
        max(loaded_date)::date as last_scraped_date,
        first(revenue order by loaded_date desc, revenue desc) as last_scraped_revenue
    from {{snapshot_clean}}
    where year_part = '2025'
    group by title
)
select
    * replace (coalesce(replaced_rows, 0) as replaced_rows),
    title in (select rule_value from draft_rules where rule_type = 'exclusion') as also_excluded
from entered left join scraped using (title)
