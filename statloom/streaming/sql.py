"""DuckDB reference queries for the expected streaming outputs once all input has been processed."""

PUBLIC_SCORES = """
select submission_id, count(*) as n_scored, avg((prediction - percent_proficient) ** 2) as public_mse
from (select distinct submission_id, assessment_id, prediction from submission_lines where isfinite(prediction))
join school_scores using (assessment_id) where split = 'public' and isfinite(percent_proficient) group by all
"""
