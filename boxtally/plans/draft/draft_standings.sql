select
    name,
    count(*) as titles,
    sum(counted_revenue)::bigint as total_revenue,
    sum(score order by score) as total_score,
    first(title order by score desc, title) as best_title,
    rank() over (order by total_score desc) as standing
from {{counted_holdings}}
group by name
