with days as {{daily_gross}},
scrapes as (
    select
        *, lag(scraped_date) over (partition by release_year order by scraped_date) as previous_date
    from (select distinct release_year, scraped_date from chart_snapshots)
    qualify previous_date is not null
),
earlier as (
    select s.*, title, gross as old_gross
    from scrapes s join days d on d.release_year = s.release_year and d.scraped_date = previous_date
),
later as (
    select s.*, title, gross as new_gross
    from scrapes s join days using (release_year, scraped_date)
)
select
    release_year, scraped_date, title, previous_date,
    case when old_gross is null then 'entered' when new_gross is null then 'left' else 'changed' end
        as change_type,
    old_gross, new_gross
from earlier full join later using (release_year, scraped_date, previous_date, title)
where old_gross is distinct from new_gross
