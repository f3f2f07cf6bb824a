"""DuckDB reference queries that define the expected output of the housing jobs."""

from statloom.plans.sql import finite_or_null, trim_whitespace, parse_int

_HOMES_CTE = f"homes as (select * replace ({trim_whitespace('acct')} as acct) from real_acct where state_class = 'A1')"
_COHORT_CTE = f"{_HOMES_CTE}, cohort as (select distinct acct from homes where yr = 2019 and isfinite(assessed_val))"
_YEARLY_CTE = f"""{_HOMES_CTE}, yearly as (
    select acct, yr, max(neighborhood_code) as neighborhood_code, max(assessed_val) as assessed_val
    from homes where isfinite(assessed_val) group by all
)"""


def _cohort_semi_join_sql(table: str) -> str:
    return f"(select * replace ({trim_whitespace('acct')} as acct) from {table}) semi join cohort using (acct)"


def _conditional_sum_sql(value_col: str, condition: str) -> str:
    return f"if(count(*) filter ({condition}) = 0, 0, sum({finite_or_null(value_col)}) filter ({condition}))"


def _area_sum_sql(pattern: str) -> str:
    return _conditional_sum_sql("area", f"regexp_full_match(sar_dscr, '{pattern}')")


def _units_sum_sql(pattern: str) -> str:
    return _conditional_sum_sql("units", f"regexp_full_match(type_dscr, '{pattern}')")


_YEAR_COLUMNS = ",".join(
    f"""
    max({finite_or_null("bld_ar")}) filter (yr = {year}) as building_area_{year},
    max({finite_or_null("land_ar")}) filter (yr = {year}) as land_area_{year},
    max({finite_or_null("bld_val")}) filter (yr = {year}) as building_value_{year},
    max({finite_or_null("land_val")}) filter (yr = {year}) as land_value_{year},
    max({finite_or_null("assessed_val")}) filter (yr = {year}) as assessed_{year},
    bool_or(nullif(protested, '') = 'Y') filter (yr = {year}) as protested_{year}"""
    for year in range(2015, 2020)
)

ASSESSMENT_HISTORY = f"""
with {_HOMES_CTE}
select acct, {_YEAR_COLUMNS},
    max({parse_int("school_dist")}) filter (yr = 2019) as school_dist,
    sha1('demo-salt' || max(nullif({trim_whitespace("map_facet")}, '')) filter (yr = 2019)) as zone,
    sha1('demo-salt' || max(neighborhood_code) filter (yr = 2019)) as subneighborhood,
    sha1('demo-salt' || max(neighborhood_grp) filter (yr = 2019)) as neighborhood,
    sha1('demo-salt' || max(market_area_1) filter (yr = 2019)) as region,
    assessed_2019 as target
from homes group by acct having target is not null
"""

EXTERIOR_AREAS = f"""
with {_COHORT_CTE}
select acct, yr,
    {_area_sum_sql("BASE AREA PRI")} as floor_area_primary,
    {_area_sum_sql("BASE AREA UPR")} as floor_area_upper,
    {_area_sum_sql("BASE AREA LWR|BASEMENT|PART BASEMENT|UNFIN BASEMENT LWR")} as floor_area_lower,
    {_area_sum_sql("(MAS/BRK|FRAME) GARAGE (PRI|LWR)|CARPORT PRI")} as garage_area,
    {_area_sum_sql("OPEN FRAME PORCH (PRI|UPR|LWR)|OPEN MAS PORCH (PRI|UPR)|ENCL (FRAME|MAS) PORCH PRI")} as porch_area,
    {_area_sum_sql("WOOD DECK (PRI|UPR|LWR)")} as deck_area,
    {_area_sum_sql("MOBILE HOME (8-11|12-14|15-19|20-29|> 30) Width")} as mobile_home_area
from {_cohort_semi_join_sql("exterior")} group by all
"""

ROOM_COUNTS = f"""
with {_COHORT_CTE}
select acct, yr,
    {_units_sum_sql("Story Height Index")} as floors,
    {_units_sum_sql("Room:  Half Bath")} as half_bath,
    {_units_sum_sql("Room:  Full Bath")} as full_bath,
    {_units_sum_sql("Room:  Total")} as total_rooms,
    {_units_sum_sql("Room:  Bedroom")} as bedrooms,
    {_units_sum_sql("Fireplace: (Metal Prefab|Masonry Firebrick|Direct Vent)")} as fireplaces,
    {_units_sum_sql("Elevator Stops|Elev:  Elect / Pass")} > 0 as elevator
from {_cohort_semi_join_sql("fixtures")} group by all
"""

STRUCTURE_ATTRIBUTES = f"""
with {_COHORT_CTE}, attributes as (
    select acct, yr, {trim_whitespace("type")} as kind, category_dscr as text, coalesce(code, 0) as code,
        case when text like '%Crawl%' then 'Crawl Space' when text like '%Basement%' then 'Basement'
             when text like '%Piers%' then 'Pier and Beam' when text like '%Slab%' then 'Slab' end as foundation,
        case when text like '%Frame%' then 'Concrete Block' when text like '%Veneer%' then 'Brick Veneer'
             when text like '%Masonry%' then 'Brick Masonry' when text like '%Stucco%' then 'Stucco'
             when text like '%Stone%' then 'Stone' when text like '%Vinyl%' then 'Vinyl' else 'Other' end as wall
    from {_cohort_semi_join_sql("structural_elem1")} where bld_num = 1
)
select acct, yr,
    max(text) filter (kind = 'CDU') as building_condition,
    coalesce(string_agg(foundation, ' and ' order by foundation) filter (kind = 'FND'),
             max('') filter (kind = 'FND')) as foundation_type,
    max(text) filter (kind = 'GRD') as grade,
    sum(if(text in ('Central Heat/AC', 'A/C Only'), code, 0)) filter (kind = 'HAC') > 0 as has_cooling,
    sum(if(text in ('Central Heat/AC', 'Central Heat'), code, 0)) filter (kind = 'HAC') > 0 as has_heat,
    max(text) filter (kind = 'PCR') as physical_condition,
    string_agg(distinct wall, ' and ' order by wall) filter (kind = 'XWR') as exterior_walls
from attributes where kind in ('CDU', 'FND', 'GRD', 'HAC', 'PCR', 'XWR') group by all
"""

BUILDING_DETAILS = f"""
with construction as (
    with {_COHORT_CTE}
    select acct, yr, max({trim_whitespace("qa_cd")}) as quality, max(dscr) as quality_description,
           max(date_erected) as year_built, max({parse_int("yr_remodel")}) as year_remodeled
    from {_cohort_semi_join_sql("building_res")} where bld_num = 1 group by all
)
select sha1('demo-salt' || acct) as acct, yr as year, * exclude (acct, yr)
from (
    from ({EXTERIOR_AREAS}) as areas full join ({ROOM_COUNTS}) as rooms using (acct, yr)
    full join construction using (acct, yr) full join ({STRUCTURE_ATTRIBUTES}) as structure using (acct, yr)
) where yr between 2015 and 2019
"""

RELEASE_SIZES = f"""
with details as materialized ({BUILDING_DETAILS}),
sizes as (select count(*) as n, n * 3 // 5 as n_train from ({ASSESSMENT_HISTORY}))
select 'appraisals' as output_name, count(*) as n_rows, 18 as n_columns
from real_acct where state_class = 'A1' and yr between 2015 and 2019
union all select 'assessment_history', n, 37 from sizes
union all select 'assessment_history_train', n_train, 37 from sizes
union all select 'assessment_history_test', n - n_train, 33 from sizes
union all select unnest(['solution', 'example']), n - n_train, 2 from sizes
union all select 'building_details_' || year, count(acct), 27
          from range(2015, 2020) as years(year) left join details using (year) group by year
"""

HOT_NEIGHBORHOODS = f"""
with {_HOMES_CTE}, yearly as (
    select acct, yr, max(neighborhood_code) as neighborhood_code, max(assessed_val) as assessed_val
    from homes where isfinite(assessed_val) and assessed_val > 0 group by all
), medians as (
    select now.yr, now.neighborhood_code, count(*) as n, median(now.assessed_val / past.assessed_val) as median_growth
    from yearly as now join yearly as past on now.acct = past.acct and now.yr = past.yr + 1 group by all
)
select *, rank() over (partition by yr order by median_growth desc) as place from medians
"""

NEIGHBORHOOD_RELATIVE_VALUES = f"""
with {_YEARLY_CTE}
select *, avg(assessed_val) over peers as group_mean, var_samp(assessed_val) over peers as group_var,
       max(assessed_val) over peers as group_max, assessed_val / nullif(group_mean, 0) as ratio
from yearly window peers as (partition by yr, neighborhood_code)
"""

NEIGHBORHOOD_TOP_VALUES = f"""
with {_YEARLY_CTE}
select yr, neighborhood_code, acct, assessed_val,
       rank() over (partition by yr, neighborhood_code order by assessed_val desc)::int as place
from yearly qualify place <= 5
"""

VALUE_RANK_BINS = f"""
with {_HOMES_CTE}, yearly as (select acct, yr, max({finite_or_null("assessed_val")}) as assessed_val from homes group by all)
select *, row_number() over overall as overall_position,
       row_number() over (partition by yr order by assessed_val desc nulls last, acct) as year_position,
       (ntile(10) over overall)::int as bin
from yearly window overall as (order by assessed_val desc nulls last, acct, yr)
"""

ASSESSMENT_GAP_FILL = f"""
with {_HOMES_CTE}, yearly as (select acct, yr, max(nullif({finite_or_null("assessed_val")}, 0)) as value from homes group by all),
known as (from yearly where value is not null)
select gap.acct, gap.yr, a.value + (b.value - a.value) * (gap.yr - a.yr) / (b.yr - a.yr) as estimate
from yearly as gap
asof left join known as a on a.acct = gap.acct and gap.yr > a.yr
asof left join known as b on b.acct = gap.acct and gap.yr < b.yr
where gap.value is null
"""

ACCOUNT_TURNOVER = f"""
with {_HOMES_CTE}
from (
    select *, 'added' as movement from (select acct, yr from homes except select acct, yr + 1 from homes)
    union all select *, 'dropped' from (select acct, yr + 1 from homes except select acct, yr from homes)
) where yr between 2016 and 2019
"""

ADJUSTED_RAND = f"""
with codes as (
    from (select row_number() over () as line, * from real_acct) unpivot include nulls (
        raw for name in (key_map, map_facet, market_area_1, neighborhood_code, neighborhood_grp)
    ) select line, yr, name, nullif({trim_whitespace("raw")}, '') as code
), paired as (
    select a.yr, a.name as column_a, b.name as column_b, a.code as code_a, b.code as code_b
    from codes as a join codes as b on a.line = b.line and a.name < b.name
), peers as (
    select yr, column_a, column_b,
           count(*) over (partition by yr, column_a, column_b, code_a) - 1 as in_a,
           count(*) over (partition by yr, column_a, column_b, code_b) - 1 as in_b,
           count(*) over (partition by yr, column_a, column_b, code_a, code_b) - 1 as in_both
    from paired where code_a is not null and code_b is not null
), sums as (
    select yr, column_a, column_b, count(*) as n, sum(in_a) / 2 as a, sum(in_b) / 2 as b, sum(in_both) / 2 as s,
           a * b / nullif(n * (n - 1) / 2, 0) as expected
    from peers group by yr, column_a, column_b
)
select yr, column_a, column_b, coalesce(n, 0) as n, (s - expected) / nullif((a + b) / 2 - expected, 0) as ari
from (select distinct yr, column_a, column_b from paired) left join sums using (yr, column_a, column_b)
"""

PIECEWISE_LINEAR = f"""
with {_HOMES_CTE}, bucketed as (
    select bld_ar as x, assessed_val as y, ntile(5) over (order by bld_ar, assessed_val)::int as bucket
    from homes where isfinite(bld_ar) and isfinite(assessed_val)
)
select bucket, count(*) as n, min(x) as x_min, max(x) as x_max,
       if(x_min < x_max, regr_intercept(y, x), null) as intercept, if(x_min < x_max, regr_slope(y, x), null) as slope
from bucketed group by bucket
"""

BEST_SPLIT = f"""
with {_HOMES_CTE}, long as (
    unpivot (
        select assessed_val as y, bld_ar, land_ar, yr_impr::double as yr_impr, yr::double as yr from homes
        where isfinite(assessed_val) and isfinite(bld_ar) and isfinite(land_ar) and yr_impr is not null
    ) on bld_ar, land_ar, yr_impr, yr into name feature value x
), sides as (
    select distinct feature, (x + min(x) over above) / 2 as cut,
           count(*) over below as n_left, count(*) over above as n_right,
           avg(y) over below as mean_left, avg(y) over above as mean_right,
           n_left * var_pop(y) over below + n_right * var_pop(y) over above as sse
    from long
    window below as (partition by feature order by x),
           above as (partition by feature order by x groups between 1 following and unbounded following)
), best as (
    from sides where n_right > 0 qualify row_number() over (partition by feature order by sse, cut) = 1
)
select *, row_number() over (order by sse, feature) = 1 as is_best from best
"""
