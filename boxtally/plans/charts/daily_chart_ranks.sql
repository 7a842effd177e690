with ranked as (
    select
        *,
        rank() over (partition by release_year, scraped_date order by gross desc) as chart_rank,
        dense_rank() over (partition by release_year order by scraped_date) as day_no
    from {{daily_gross}}
)
select
    release_year, scraped_date, title, gross, chart_rank,
    if(lag(day_no) over run = day_no - 1, lag(chart_rank) over run, null) as previous_rank,
    min(chart_rank) over run as best_rank
from ranked
window run as (partition by release_year, title order by scraped_date)
