-- A title's one gross per release year and day.
select release_year, release_group as title, scraped_date, max(worldwide_amount) as gross
from {{snapshot_amounts}}
where release_group is not null and worldwide_amount is not null
group by all
