"""DuckDB reference queries that define the expected output of the school jobs."""

from statloom.plans.sql import finite_or_null

_TRAIN = "train as (select *, percent_proficient as y from school_scores where split = 'train' and isfinite(y))"

# Compute all pairwise school distances with a cross join, which is only feasible on test-sized data.
_DISTANCES = """
placed as (select * from school_covariates where isfinite(map_x) and isfinite(map_y)),
distances as (
    select a.school, b.school as neighbor, sqrt((a.map_x - b.map_x) ** 2 + (a.map_y - b.map_y) ** 2) as distance,
           b.district_type as label, b.percent_free_lunch as lunch
    from placed as a, placed as b
)"""

_TEXT_COLUMNS = "school, district, county, district_type, region"

SCHOOL_PROFILE = f"""
with texts as (
    from (select {_TEXT_COLUMNS} from school_covariates) unpivot include nulls (x for column_name in (columns(*)))
), numbers as (
    from (select columns(* exclude ({_TEXT_COLUMNS}))::double from school_covariates)
    unpivot include nulls (raw for column_name in (columns(*))) select column_name, {finite_or_null("raw")} as x
)
select column_name, 'numeric' as kind, count(*) - count(x) as n_missing, count(distinct x) as n_distinct,
       avg(x) as mean, stddev_samp(x) as sd, min(x) as p0, quantile_cont(x, 0.25) as p25,
       quantile_cont(x, 0.5) as p50, quantile_cont(x, 0.75) as p75, max(x) as p100
from numbers group by all
union all by name
select column_name, 'text' as kind, count(*) - count(x) as n_missing, count(distinct x) as n_distinct,
       min(length(x))::int as min_length, max(length(x))::int as max_length
from texts group by all
"""

SCORE_HISTOGRAM = f"""
with {_TRAIN}, binned as (
    select subgroup_name, min(y) over () as lo, max(y) over () as hi,
           if(hi = lo, 1, least(1 + floor(30 * (y - lo) / (hi - lo)), 30)) as own_bin
    from train
), candidates as (select *, unnest(range(1, 31))::int as bin from binned)
select subgroup_name, bin, lo + (bin - 1) * (hi - lo) / 30 as bin_low, lo + bin * (hi - lo) / 30 as bin_high,
       count(*) filter (own_bin = bin) as n
from candidates group by all
"""

SCORE_GROUP_SUMMARY = f"""
select district_type, subgroup_name, assessment_name, count(*) as n_rows,
       count(distinct [school]) as n_schools, count(distinct [county]) as n_counties,
       sum(n_students)::bigint as total_students,
       avg(y) as mean_score, var_samp(y) as var_score, min(y) as min_score, max(y) as max_score
from (select *, {finite_or_null("percent_proficient")} as y from school_scores where split = 'train')
left join school_covariates using (school) group by all
"""

SUBGROUP_SCORE_TABLE = f"""
with {_TRAIN}
select school, avg(y) filter (subgroup_name = 'All Pupils') as all_pupils,
       avg(y) filter (subgroup_name = 'Girls') as girls, avg(y) filter (subgroup_name = 'Boys') as boys,
       avg(y) filter (subgroup_name = 'Low Income') as low_income,
       avg(y) filter (subgroup_name = 'Not Low Income') as not_low_income,
       girls - boys as gender_gap, not_low_income - low_income as income_gap
from train group by school
"""

ENROLLMENT_LONG = """
select school, grade, pupils, pupils / nullif(sum(pupils) over whole, 0) as share,
       (n_pupils - sum(pupils) over whole)::bigint as unaccounted
from school_covariates unpivot include nulls (pupils for grade in (columns('^(pre_k|k|grade_[0-9][0-9])$')))
window whole as (partition by school)
"""

COVARIATE_CORRELATIONS = f"""
with long as (
    from (
        select school, columns(* exclude ({_TEXT_COLUMNS}, map_x, map_y))::double
        from (from school_covariates left join district_covariates using (district))
    ) unpivot include nulls (raw for name in (columns(* exclude (school)))) select school, name, {finite_or_null("raw")} as x
), paired as (
    select a.name as column_a, b.name as column_b, a.x + 0 * b.x as u, b.x + 0 * a.x as v
    from long as a join long as b on a.school = b.school and a.name <= b.name
)
select column_a, column_b, count(u) as n, sum(u * v) as cross_product, covar_samp(u, v) as covariance,
       if(min(u) < max(u) and min(v) < max(v), corr(u, v), null) as correlation
from paired group by all
"""

DESIGN_MATRIX = f"""
with joined as (
    select * replace (n_students::double as n_students)
    from school_scores left join school_covariates using (school) left join district_covariates using (district)
), numbers as (
    from joined
    unpivot include nulls (raw for name in (n_students, percent_free_lunch, attendance_rate, percent_diploma))
    select assessment_id, name, {finite_or_null("raw")} as x, if(split = 'train', x, null) as seen
), texts as (
    from joined unpivot (level for name in (subgroup_name, assessment_name, district_type))
    select assessment_id, name, level, if(split = 'train', level, null) as seen
)
select assessment_id, 'intercept' as feature, 1::double as value from joined
union all
select assessment_id, name, coalesce((x - avg(seen) over own) / nullif(stddev_samp(seen) over own, 0), 0)
from numbers window own as (partition by name)
union all
select assessment_id, name || '=' || level, 1 from texts
qualify count(seen) over (partition by name, level) > 0 and level > min(seen) over (partition by name)
"""

SHRUNK_SCHOOL_MEANS = f"""
with {_TRAIN}, effects as (
    select school, (select avg(y) from train) as overall, count(*) as n, avg(y) as own, var_samp(y) as s2
    from train group by school
)
select school, n, own - overall as effect, coalesce(effect ** 2 / nullif(effect ** 2 + s2 / n, 0), 0) as factor,
       least(greatest(overall + factor * effect, 0), 100) as estimate, greatest(effect, 0) as positive_effect,
       sign(effect) * greatest(abs(effect) - 5, 0) as soft_effect, effect / (1 + 5 / n) as ridge_effect
from effects
"""

POISSON_BAYES = """
with staffed as (
    select school, district_type, [number_of_teachers, number_of_counselors, number_of_social_workers] as counts
    from school_covariates where len([x for x in counts if isfinite(x) and x >= 0 and x = floor(x)]) = 3
), long as (select school, district_type, unnest(counts) as x, unnest([1, 2, 3]) as post from staffed),
rates as (
    select district_type as label, post, avg(x) as rate, count(*) as size from long where label is not null group by all
), fits as (
    select school, label, size, sum(if(x = 0, 0, x * ln(nullif(rate, 0))) - rate - lgamma(x + 1)) as log_likelihood
    from long join rates using (post) group by all having not bool_or(rate = 0 and x > 0)
), scored as (
    select *, log_likelihood + ln(size) - max(log_likelihood + ln(size)) over (partition by school) as score from fits
), best as (
    select school, label as predicted, 1 / sum(exp(score)) over (partition by school) as posterior, log_likelihood
    from scored qualify row_number() over (partition by school order by score desc, label) = 1
)
from (select school from staffed) left join best using (school)
"""

NEAREST_SCHOOLS = f"""
with {_DISTANCES}
select school, row_number() over (partition by school order by distance, neighbor)::int as neighbor_rank,
       neighbor, distance
from distances where school != neighbor qualify neighbor_rank <= 4
"""

SCHOOLS_WITHIN_RADIUS = f"""
with {_DISTANCES}
select school as school_a, neighbor as school_b, distance from distances where school < neighbor and distance <= 1500
"""

KNN_REGRESSION = f"""
with {_DISTANCES}, donors as (
    select school, list(lunch order by distance, neighbor) as shares
    from distances where school != neighbor and isfinite(lunch) group by school
), sized as (select *, unnest([1, 10]) as n_neighbors from placed left join donors using (school))
select school, n_neighbors, {finite_or_null("percent_free_lunch")} as actual, list_avg(shares[1:n_neighbors]) as prediction
from sized
"""

KNN_ERROR_CURVE = f"""
with {_DISTANCES}, ranked as (
    select school, label,
           row_number() over (partition by school order by school != neighbor, distance, neighbor) as turn
    from distances where label is not null and md5(neighbor) >= '4' qualify turn <= 20
), votes as (
    select school, n_neighbors, label from (select *, unnest(range(1, 21))::int as n_neighbors from ranked)
    where turn <= n_neighbors group by school, n_neighbors, label
    qualify row_number() over (partition by school, n_neighbors order by count(*) desc, label) = 1
), errors as (
    select n_neighbors, avg((label != district_type)::int) filter (md5(school) >= '4') as train_error,
           avg((label != district_type)::int) filter (md5(school) < '4') as test_error
    from votes join placed using (school) group by all
)
select *, test_error is not null and row_number() over (order by test_error, n_neighbors) = 1 as is_best from errors
"""

KNN_DECISION_SURFACE = """
with placed as (from school_covariates where isfinite(map_x) and isfinite(map_y) and district_type is not null),
bounds as (
    select min(map_x) as x0, max(map_x) as x1, min(map_y) as y0, max(map_y) as y1, unnest(range(101 * 101)) as spot
    from placed
), spots as (
    select (spot // 101)::int as x_index, (spot % 101)::int as y_index,
           x0 + (x1 - x0) * x_index / 100 as grid_x, y0 + (y1 - y0) * y_index / 100 as grid_y
    from bounds
), voters as (
    select spots.*,
           unnest(min_by(district_type, ((grid_x - map_x) ** 2 + (grid_y - map_y) ** 2, school), 3)) as predicted
    from spots, placed group by x_index, y_index, grid_x, grid_y
)
from (select *, count(*)::int as votes from voters group by all)
qualify row_number() over (partition by x_index, y_index order by votes desc, predicted) = 1
"""
