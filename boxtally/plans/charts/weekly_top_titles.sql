with weeks as (
    select
        release_year, title,
        date_trunc('week', scraped_date)::date as week_start,
        arg_max(gross, scraped_date) as week_gross
    from {{daily_gross}}
    group by all
),
gains as (
    select *, week_gross - lag(week_gross, 1, 0) over run as gain
    from weeks
    window run as (partition by release_year, title order by week_start)
)
select release_year, week_start, (row_number() over week)::int as place, title, week_gross, gain
from gains
window week as (partition by release_year, week_start order by gain desc, title)
qualify place <= 10
