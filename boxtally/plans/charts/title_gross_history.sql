with numbered as (
    select
        *,
        row_number() over (partition by release_year, title order by scraped_date)
        - row_number() over (partition by release_year, title, gross order by scraped_date)
            as island
    from {{daily_gross}}
),
stretches as (
    select release_year, title, min(scraped_date) as valid_from, gross, count(*) as days_seen
    from numbered
    group by release_year, title, gross, island
)
select
    release_year, title, valid_from,
    lead(valid_from) over (partition by release_year, title order by valid_from) as valid_to,
    gross, days_seen,
    valid_to is null as is_current
from stretches
