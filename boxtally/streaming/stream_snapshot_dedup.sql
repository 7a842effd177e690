select distinct release_year, scraped_date, release_group, worldwide, domestic, foreign_gross
from chart_snapshots
