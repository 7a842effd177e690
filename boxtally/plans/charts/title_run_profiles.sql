with days as {{daily_gross}},
runs as (
    select
        release_year, title,
        min(scraped_date) as first_date,
        max(scraped_date) as last_date,
        count(*) as days_listed,
        arg_max(gross, scraped_date) as final_gross
    from days
    group by all
)
select
    release_year, title, first_date, last_date, days_listed,
    arg_max(gross, scraped_date) filter (scraped_date - first_date <= 6) as opening_gross,
    final_gross,
    if(opening_gross > 0, final_gross / opening_gross, null) as multiple,
    min((scraped_date - first_date)::int) filter (
        final_gross > 0 and 10 * gross::hugeint >= 9 * final_gross::hugeint
    ) as days_to_90
from days join runs using (release_year, title)
group by release_year, title, first_date, last_date, days_listed, final_gross
