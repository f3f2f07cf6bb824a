"""Jobs for loading, exploring, modelling and clustering school and exam score data."""

from statloom.plans.schools.bases import (
    orthogonal_polynomial_features,
    principal_component_regression,
)
from statloom.plans.schools.classification import (
    gaussian_classifiers,
    linear_svm,
    logistic_cross_validation,
    nonlinear_classifiers,
    poisson_bayes,
    poisson_gamma_models,
)
from statloom.plans.schools.curves import (
    additive_model,
    kernel_ridge,
    local_regression,
    partial_effects,
    spline_regression,
)
from statloom.plans.schools.district_types import (
    kernel_knn_classifier,
    out_of_bag_vote,
    school_record_likelihoods,
)
from statloom.plans.schools.ensembles import (
    bagging_out_of_bag,
    bias_variance_resampled,
    boosting_curve,
    model_comparison,
    regression_tree,
)
from statloom.plans.schools.exploration import (
    bootstrap_standard_errors,
    covariate_correlations,
    design_matrix,
    enrollment_long,
    fixed_size_sample,
    school_profile,
    score_group_summary,
    score_histogram,
    subgroup_score_table,
    three_way_split,
)
from statloom.plans.schools.geography import (
    density_clusters,
    knn_bias_variance,
    knn_decision_surface,
    knn_error_curve,
    knn_regression,
    nearest_schools,
    neighbor_components,
    schools_within_radius,
    single_linkage_cuts,
)
from statloom.plans.schools.regression import (
    difference_penalty_fits,
    elastic_net_path,
    gradient_descent_trace,
    group_lasso,
    lasso_cross_validation,
    ols_diagnostics,
    ols_wls_coefficients,
    permutation_importance,
    polynomial_degree_curve,
    ridge_validation_curve,
    shrunk_school_means,
    subset_selection,
)
from statloom.plans.schools.segments import (
    complete_linkage_clusters,
    consensus_clustering,
    gaussian_mixture,
    kmeans_elbow,
    kmedoids,
    pca_impute,
    poisson_clusters,
    school_pca,
)

__all__ = [
    "additive_model",
    "bagging_out_of_bag",
    "bias_variance_resampled",
    "boosting_curve",
    "bootstrap_standard_errors",
    "complete_linkage_clusters",
    "consensus_clustering",
    "covariate_correlations",
    "density_clusters",
    "design_matrix",
    "difference_penalty_fits",
    "elastic_net_path",
    "enrollment_long",
    "fixed_size_sample",
    "gaussian_classifiers",
    "gaussian_mixture",
    "gradient_descent_trace",
    "group_lasso",
    "kernel_knn_classifier",
    "kernel_ridge",
    "kmeans_elbow",
    "kmedoids",
    "knn_bias_variance",
    "knn_decision_surface",
    "knn_error_curve",
    "knn_regression",
    "lasso_cross_validation",
    "linear_svm",
    "local_regression",
    "logistic_cross_validation",
    "model_comparison",
    "nearest_schools",
    "neighbor_components",
    "nonlinear_classifiers",
    "ols_diagnostics",
    "ols_wls_coefficients",
    "orthogonal_polynomial_features",
    "out_of_bag_vote",
    "partial_effects",
    "pca_impute",
    "permutation_importance",
    "poisson_bayes",
    "poisson_clusters",
    "poisson_gamma_models",
    "polynomial_degree_curve",
    "principal_component_regression",
    "regression_tree",
    "ridge_validation_curve",
    "school_pca",
    "school_profile",
    "school_record_likelihoods",
    "schools_within_radius",
    "score_group_summary",
    "score_histogram",
    "shrunk_school_means",
    "single_linkage_cuts",
    "spline_regression",
    "subgroup_score_table",
    "subset_selection",
    "three_way_split",
]
