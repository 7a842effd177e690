with rules as {{draft_rules_split}}
select
    p.*,
    coalesce(m.multiplier, r.multiplier, 1) as multiplier,
    case
        when m.multiplier is not null then 'movie'
        when r.multiplier is not null then 'round'
        else 'default'
    end as multiplier_source
from draft_picks p
left join rules m on m.rule_type = 'movie' and m.movie = p.movie
left join rules r on r.round = p.round
