select
    release_year, title,
    min(scraped_date) as first_date,
    max(scraped_date) as last_date,
    arg_max(gross, scraped_date) as gross
from {{daily_gross}}
group by all
