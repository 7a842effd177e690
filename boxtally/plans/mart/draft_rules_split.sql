select
    rule_type,
    if(rule_type = 'round', null, rule_value) as movie,
    if(rule_type = 'round', rule_value, null) as "round",
    case
        when rule_type <> 'exclusion' and regexp_full_match(
            lower(multiplier), '\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*'
        ) then try_cast(multiplier as float)
    end as multiplier
from draft_rules
where rule_type in ('exclusion', 'movie', 'round')
