"""DuckDB reference queries that define the expected output of the competition jobs."""

from statloom.plans.sql import finite_or_null

_TEST_CTE = "test as (select * from school_scores where split in ('public', 'private'))"
_TRAIN_CTE = "train as (select * from school_scores where split = 'train' and isfinite(percent_proficient))"
_SCORED_CTE = f"""{_TEST_CTE}, scored as (
    select submission_id, subgroup_name, prediction, percent_proficient as y, prediction - y as e,
           y >= 50 as passed, prediction >= 50 as flagged, least(greatest(prediction, 0), 100) as clamped
    from submission_lines join test using (assessment_id) where isfinite(prediction) and isfinite(percent_proficient)
)"""

STATE_MEAN_SUBMISSION = f"""
with {_TEST_CTE}, {_TRAIN_CTE}
select assessment_id, (select avg(percent_proficient) from train) as percent_proficient from test
"""

COUNTY_MEAN_SUBMISSION = f"""
with {_TEST_CTE}, {_TRAIN_CTE}, means as (
    select county, subgroup_name, assessment_name, avg(percent_proficient) as mean
    from train join school_covariates using (school) group by all
)
select assessment_id, coalesce(mean, (select avg(percent_proficient) from train)) as percent_proficient
from test join school_covariates as c using (school)
left join means on means.county is not distinct from c.county
    and means.subgroup_name is not distinct from test.subgroup_name
    and means.assessment_name is not distinct from test.assessment_name
"""

SUBMISSION_PARITY = f"""
with {_TEST_CTE}, uploads as (
    select submission_id as id, min(team_id) as team, count(*) as n, count({finite_or_null("prediction")}) = n as complete,
           list_distinct(list(assessment_id)) as ids
    from submission_lines group by submission_id
), gaps as (
    select a.submission_id as a, b.submission_id as b, max(abs(a.prediction - b.prediction)) as max_abs_diff
    from submission_lines as a join submission_lines as b using (assessment_id)
    where isfinite(a.prediction) and isfinite(b.prediction) group by all
), pairs as (
    select a.id as submission_a, b.id as submission_b, a.n as n_a, b.n as n_b, (select count(*) from test) as n_test,
           len(a.ids) + len(b.ids) - 2 * len(list_intersect(a.ids, b.ids)) as n_unmatched, max_abs_diff,
           a.complete and b.complete as complete
    from uploads as a join uploads as b on a.team = b.team and a.id < b.id
    left join gaps on gaps.a = a.id and gaps.b = b.id
)
select * exclude (complete),
       coalesce(n_a = n_test and n_b = n_test and n_unmatched = 0 and complete and max_abs_diff < 1e-8, false) as agree
from pairs
"""

SUBMISSION_VALIDATION = f"""
with {_TEST_CTE}, uploads as (
    select submission_id, min(team_id) as team_id, min(submitted_at) as submitted_at from submission_lines group by all
), lines as (
    select *, count(*) over (partition by submission_id, assessment_id) as repeats
    from (select distinct submission_id, assessment_id, prediction from submission_lines)
), counts as (
    select submission_id, count(*) as n_lines,
           (select count(*) from test) - count(distinct test.assessment_id) as n_missing,
           count(*) - count(test.assessment_id) as n_unknown,
           count(distinct lines.assessment_id) filter (repeats > 1) as n_conflicting,
           count(*) - count({finite_or_null("prediction")}) as n_blank
    from lines left join test on lines.assessment_id = test.assessment_id group by submission_id
)
select *, case when submitted_at > timestamp '2024-05-19 23:55:00' then 'late'
               when row_number() over daily > 2 then 'over_limit'
               when n_missing + n_unknown + n_conflicting + n_blank > 0 then 'malformed' else 'accepted' end as status
from uploads join counts using (submission_id)
window daily as (partition by team_id, submitted_at::date order by submitted_at, submission_id)
"""

UPLOAD_CALENDAR = """
select team_id, sent::date as day, string_agg(strftime(sent, '%H:%M'), ', ' order by sent) as times,
       (date '2024-05-19' - day)::int as days_left,
       'Team ' || team_id || ' uploaded on ' || strftime(day, '%A, %B %-d, %Y') as subject
from (select min(team_id) as team_id, min(submitted_at) as sent from submission_lines group by submission_id)
group by team_id, day
"""

LEADERBOARD_GRADES = f"""
with accepted as (from ({SUBMISSION_VALIDATION}) where status = 'accepted'),
labelled as (select assessment_id, split, percent_proficient as y from school_scores where isfinite(y)),
errors as (
    select submission_id, avg((prediction - y) ** 2) filter (split = 'public') as public_mse,
           avg((prediction - y) ** 2) filter (split = 'private') as private_mse
    from (select distinct submission_id, assessment_id, prediction from submission_lines)
    join labelled using (assessment_id) group by all
), picks as (
    select submission_id, true as picked from accepted
    where submission_id in (select submission_id from submission_lines where selected)
    qualify row_number() over (partition by team_id order by submitted_at desc, submission_id desc) <= 2
), baseline as (
    select avg((percent_proficient - y) ** 2) from ({COUNTY_MEAN_SUBMISSION}) join labelled using (assessment_id)
    where split = 'private'
), teams as (
    select team_id, min(public_mse) as public_mse, min(private_mse) filter (picked) as private_mse,
           (from baseline) as baseline_mse
    from accepted left join errors using (submission_id) left join picks using (submission_id) group by team_id
)
select *,
    if(private_mse < baseline_mse, 50 * (1 + (baseline_mse - private_mse) / (baseline_mse - min(private_mse) over ())),
       null) as grade,
    if(private_mse is null, null, rank() over (order by private_mse nulls last))::int as place
from teams
"""

SUBGROUP_ERROR_REPORT = f"""
with {_SCORED_CTE}
select submission_id, subgroup_name, count(*) as n, avg(e) as mean_error, avg(e * e) as mse, sqrt(mse) as rmse,
       if(min(y) < max(y), 1 - mse / var_pop(y), null) as r2, avg(abs(e)) as mae,
       avg(abs(e / y)) filter (abs(y) > 1e-6) as mape, avg((e / y) ** 2) filter (abs(y) > 1e-6) as mspe,
       avg(if(e > 0, 0.1 * e, -0.9 * e)) as pinball, avg(if(abs(e) < 10, e * e / 2, 10 * (abs(e) - 5))) as huber,
       avg(greatest(abs(e) - 5, 0)) as eps_insensitive
from scored group by submission_id, subgroup_name
"""

CONFUSION_MATRIX = f"""
with {_SCORED_CTE}, pairs as (select *, unnest(range(9)) as pair, ['low', 'middle', 'high'] as bands from scored),
counts as (
    select submission_id, bands[1 + pair // 3] as actual, bands[1 + pair % 3] as predicted,
           count(*) filter (
               pair = 3 * ((y >= 40)::int + (y >= 70)::int) + (prediction >= 40)::int + (prediction >= 70)::int
           ) as n
    from pairs group by all
)
select *, n / nullif(sum(n) over (partition by submission_id, actual), 0) as row_share from counts
"""

CLASSIFICATION_METRICS = f"""
with {_SCORED_CTE}, counts as (
    select submission_id, count(*) filter (passed and flagged) as tp, count(*) filter (not passed and flagged) as fp,
           count(*) filter (passed and not flagged) as fn, count(*) filter (not passed and not flagged) as tn
    from scored group by all
)
select *, tp / nullif(tp + fn, 0) as tpr, 1 - tpr as fnr, tn / nullif(tn + fp, 0) as tnr, 1 - tnr as fpr,
       tp / nullif(tp + fp, 0) as ppv, 1 - ppv as fdr, (tp + tn) / (tp + fp + fn + tn) as accuracy,
       (tpr + tnr) / 2 as balanced_accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) as f1,
       sqrt(ppv * tpr) as fowlkes_mallows
from counts
"""

ROC_CURVE = f"""
with {_SCORED_CTE}, ranked as (
    select *, rank() over upward + (count(*) over (partition by submission_id, prediction) - 1) / 2 as middle_rank,
           nullif(count(*) filter (passed) over whole, 0) as positives,
           nullif(count(*) filter (not passed) over whole, 0) as negatives
    from scored window whole as (partition by submission_id), upward as (partition by submission_id order by prediction)
)
select distinct submission_id, prediction as threshold,
       count(*) filter (passed) over downward / positives as sensitivity,
       1 - count(*) filter (not passed) over downward / negatives as specificity,
       (sum(middle_rank) filter (passed) over (partition by submission_id) / positives - (positives + 1) / 2)
           / negatives as auc
from ranked window downward as (partition by submission_id order by prediction desc)
"""

CALIBRATION_SCORES = f"""
with {_SCORED_CTE}, chances as (select *, clamped / 100 as p, passed::int as t from scored)
select submission_id, least(1 + floor(clamped / 10), 10)::int as bin, count(*) as n, avg(p) as mean_predicted,
       avg(t) as observed_rate, avg((p - t) ** 2) as brier, avg(-ln(greatest(if(passed, p, 1 - p), 1e-15))) as log_loss,
       avg(greatest(0, 1 - (2 * t - 1) * (2 * p - 1))) as hinge
from chances group by all
"""

FAIRNESS_GAPS = f"""
with {_SCORED_CTE}, rates as (
    select submission_id, subgroup_name, count(*) as n, avg(flagged::int) as positive_rate,
           avg(flagged::int) filter (passed) as tpr
    from scored where subgroup_name is not null group by all
)
select *, max(positive_rate) over whole - min(positive_rate) over whole as parity_gap,
       max(tpr) over whole - min(tpr) over whole as opportunity_gap
from rates window whole as (partition by submission_id)
"""

COST_THRESHOLD = f"""
with {_SCORED_CTE},
chances as (select submission_id, clamped / 100 as p, passed, count(*) as lines from scored group by all),
candidates as (select submission_id, p as threshold from chances union select submission_id, -1 from chances),
costs as (
    select submission_id, threshold as best_threshold,
           sum(lines * if(p > threshold, if(passed, 0, 10), if(passed, 2, 0)))::bigint as best_cost
    from candidates join chances using (submission_id) group by all
), best as (
    from costs qualify row_number() over (partition by submission_id order by best_cost, best_threshold desc) = 1
), rule as (
    select submission_id, sum(lines)::bigint as n, sum(if(p > 5 / 6, lines, 0))::bigint as rule_flagged,
           sum(lines * if(p > 5 / 6, if(passed, 0, 10), if(passed, 2, 0)))::bigint as rule_cost
    from chances group by all
)
from rule join best using (submission_id)
"""

ENSEMBLE_VOTE = f"""
with {_TEST_CTE}, picked as (
    select submission_id, assessment_id, max(prediction) as value from submission_lines
    where isfinite(prediction) and submission_id in (select submission_id from submission_lines where selected)
    group by all
)
select assessment_id, count(value)::int as n_models, avg(value) as mean_prediction,
       (count(*) filter (value >= 50))::int as votes, votes > nullif(n_models, 0) / 2 as majority
from test left join picked using (assessment_id) group by assessment_id
"""
