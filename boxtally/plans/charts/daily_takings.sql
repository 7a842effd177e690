with steps as (
    select
        *,
        (scraped_date - lag(scraped_date) over run)::int as days_elapsed,
        gross - lag(gross) over run as takings
    from {{daily_gross}}
    window run as (partition by release_year, title order by scraped_date)
)
select *, (sum(takings) over week)::bigint as takings_7d
from steps
window week as (
    partition by release_year, title order by scraped_date
    range between interval 6 days preceding and current row
)
