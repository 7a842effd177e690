select name, count(*) as titles, sum(score) as total_score, max(loaded_date) as last_loaded_date
from {{counted_holdings}}
group by name
