"""One function per named query, each taking (spark, root).

``root`` is the folder holding the input tables as ``<name>.parquet``.  Each
function reads what it needs with explicit schemas and returns a lazy
DataFrame; builds that persist tables write them below the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    cashflow,
    clustering,
    customers,
    evaluation,
    fitting,
    lifetime,
    profiles,
    scores,
    segments,
    training,
    trees,
)
from ledgerlens.sources import ledger, tables
from ledgerlens.workspace import new_run_dir, shared_dir, small_partitions


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The validated current ledger with the columns analytic queries use."""
    return ledger.current_ledger(tables.ledger_rows(spark, root), ledger.ANALYTIC_COLUMNS)


def full_current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The validated current ledger with every column."""
    return ledger.current_ledger(tables.ledger_rows(spark, root))


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder for plans that read it several times."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer totals of the current ledger, checkpointed: the feed is read
    once, and everything built from them reads one customer-sized table."""
    with small_partitions(spark):
        return checkpointed(spark, cashflow.customer_totals(current_ledger(spark, root)))


def customer_features(spark: SparkSession, root: str, totals: DataFrame | None = None) -> DataFrame:
    """The customer features table, checkpointed: segment naming, standardisation
    and histograms read it more than once.  ``totals`` are stored customer totals, if the caller has them."""
    totals = customer_totals(spark, root) if totals is None else totals
    return checkpointed(spark, cashflow.customer_features_of(totals, tables.borrowers(spark, root)))


# ---------------------------------------------------------------- ledger


def ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw feed, version and validate it; write ledger and quarantine."""
    from ledgerlens.plans.ingest import ingest_ledger

    return ingest_ledger(spark, tables.ledger_rows(spark, root)).current


def ledger_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine: transactions whose latest version fails validation, with the reason."""
    from ledgerlens.plans.ingest import write_quarantine

    return write_quarantine(spark, tables.ledger_rows(spark, root))


def ledger_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row accounted for as current, repeat, superseded or rejected."""
    return ledger.ledger_quality_summary(tables.ledger_rows(spark, root))


def ledger_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch, rows loaded more than 30 days after their transaction date."""
    return ledger.late_arrivals(tables.ledger_rows(spark, root))


def ledger_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, current transactions, distinct customers and rejects."""
    return ledger.ledger_counts(tables.ledger_rows(spark, root))


def ledger_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Current-ledger rows with borrower attributes and label."""
    return cashflow.ledger_enrich(current_ledger(spark, root), tables.borrowers(spark, root))


def customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of every ledger customer, ids reconciled with the borrower master, and unmatched borrowers."""
    borrowers = tables.borrowers(spark, root)
    matched = checkpointed(spark, customers.exact_matches(current_ledger(spark, root), borrowers))
    return customers.reconciled_attributes(matched, borrowers)


def distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per type and overall."""
    return cashflow.distinct_customers_approx(current_ledger(spark, root))


# -------------------------------------------------------------- cash flow


def monthly_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Income and expense totals per customer and calendar month."""
    return cashflow.monthly_cash_flow(current_ledger(spark, root))


def cash_flow_stability(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly flow and volatility per customer and type."""
    return cashflow.cash_flow_stability(cashflow.monthly_cash_flow(current_ledger(spark, root)))


def expense_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Expense recency, frequency and monetary value per customer."""
    return cashflow.expense_rfm_of(customer_totals(spark, root))


def customer_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the customer features table; fails on duplicate keys."""
    from ledgerlens.plans.features import build_customer_features

    return build_customer_features(spark, customer_totals(spark, root), tables.borrowers(spark, root))


def feature_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's features as they were known at each month end; written as a table."""
    from ledgerlens.plans.features import build_feature_snapshots

    return build_feature_snapshots(spark, tables.ledger_rows(spark, root))


def spending_features(spark: SparkSession, root: str) -> DataFrame:
    """Legacy per-customer spending profile."""
    return cashflow.spending_features_of(customer_totals(spark, root), tables.borrowers(spark, root))


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase summary, the input of the lifetime-value models."""
    return cashflow.purchase_summary_of(customer_totals(spark, root))


def span_summary(spark: SparkSession, root: str) -> DataFrame:
    """Legacy span-based lifetime-value summary."""
    return cashflow.span_summary_of(customer_totals(spark, root))


def clv_heuristic(spark: SparkSession, root: str) -> DataFrame:
    """Fallback lifetime value from expense RFM."""
    return cashflow.clv_heuristic(cashflow.expense_rfm_of(customer_totals(spark, root)))


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline portfolio figures over the customer features."""
    return cashflow.portfolio_kpis(customer_features(spark, root))


# ----------------------------------------------------------------- scores


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest score per model version, with the newest day merged into the table before it."""
    from ledgerlens.plans.scores import daily_latest_scores

    return daily_latest_scores(spark, tables.risk_scores(spark, root))


def score_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Approve, Review or Reject for every score."""
    return scores.score_recommendation(tables.risk_scores(spark, root))


def credit_score_decision(spark: SparkSession, root: str) -> DataFrame:
    """0 to 1000 credit score and score-band decision for every score."""
    return scores.credit_score_decision(tables.risk_scores(spark, root))


def risk_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Profile gauge value and risk band for every score."""
    return scores.risk_gauge(scores.credit_score_decision(tables.risk_scores(spark, root)))


def top_by_credit_score(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n customers with the highest credit score on their latest score."""
    return scores.top_by_credit_score(tables.risk_scores(spark, root), n)


def default_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual default rate of the scored portfolio, month by month."""
    return scores.default_rate_trend(tables.risk_scores(spark, root), tables.borrowers(spark, root))


# ------------------------------------------------------------- evaluation


def evaluation_set(spark: SparkSession, root: str, model_version: str = evaluation.DEFAULT_MODEL_VERSION) -> DataFrame:
    return evaluation.evaluation_set(tables.risk_scores(spark, root), tables.borrowers(spark, root), model_version)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the latest scores of a model version."""
    return evaluation.roc_auc(evaluation_set(spark, root))


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC from binned scores, for very large evaluation sets."""
    return evaluation.roc_auc_binned(evaluation_set(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Empirical ROC curve at every distinct threshold."""
    return evaluation.roc_curve(evaluation_set(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual versus predicted counts with empty cells kept."""
    return evaluation.confusion_matrix(evaluation_set(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support."""
    return evaluation.classification_report(evaluation_set(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and default-class precision, recall and F1."""
    return evaluation.binary_metrics(evaluation_set(spark, root))


def fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Approval and default rates per protected attribute value; written as a table."""
    from ledgerlens.plans.audit import write_fairness_audit

    return write_fairness_audit(spark, evaluation.fairness_audit(evaluation_set(spark, root)))


def fairness_alert(spark: SparkSession, root: str) -> DataFrame:
    """Approval-rate gap per protected attribute, with an alert above ten points."""
    return evaluation.fairness_alert(evaluation.fairness_audit(evaluation_set(spark, root)))


# --------------------------------------------------------------- segments


def segmented_features(
    spark: SparkSession, root: str, model_id: str = segments.DEFAULT_SEGMENT_MODEL, totals: DataFrame | None = None
) -> DataFrame:
    """Customer features with cluster, distance and segment of a saved model."""
    model = segments.load_segment_model(tables.segment_models(spark, root), model_id)
    return segments.segment_assign(customer_features(spark, root, totals), model)


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the eight customer features."""
    return segments.standardize(customer_features(spark, root))


def segment_assign(spark: SparkSession, root: str) -> DataFrame:
    """Nearest saved centre and segment name for every customer with income."""
    return segmented_features(spark, root).select("customer_id", "cluster", "distance", "segment")


def segment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Segment name of every cluster with members."""
    model = segments.load_segment_model(tables.segment_models(spark, root))
    clustered = segments.assign_clusters(customer_features(spark, root), model)
    return segments.label_clusters(segments.cluster_means(clustered))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: size and mean savings ratio and volatilities."""
    return segments.cluster_profile(segmented_features(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: customers, mean income, mean savings ratio, default rate."""
    return segments.segment_summary(segmented_features(spark, root))


def formatted_segment_report(spark: SparkSession, root: str) -> DataFrame:
    """Segment summary formatted for display."""
    return segments.formatted_segment_report(segments.segment_summary(segmented_features(spark, root)))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment and per employment type."""
    return segments.category_counts(segmented_features(spark, root))


def segment_labels_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """Legacy naming of clusters by mean expense ratio."""
    totals = customer_totals(spark, root)
    spending = cashflow.spending_features_of(totals, tables.borrowers(spark, root))
    return segments.segment_labels_by_spend(spending, segmented_features(spark, root, totals=totals))


def proxy_default_label(spark: SparkSession, root: str) -> DataFrame:
    """Every spending customer's label, with proxies where the outcome is unknown."""
    totals = customer_totals(spark, root)
    spending = cashflow.spending_features_of(totals, tables.borrowers(spark, root))
    return segments.proxy_default_label(spending, segmented_features(spark, root, totals=totals))


def feature_histogram(spark: SparkSession, root: str, column: str = "avg_monthly_income", bins: int = 50) -> DataFrame:
    """Equal-width histogram of a customer feature or lifetime-value column."""
    if column in ("clv", "retention_probability", "predicted_purchases", "expected_avg_spend"):
        source = clv_scores(spark, root)
    else:
        source = customer_features(spark, root)
    return segments.feature_histogram(source, column, bins)


def customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scored row per customer with income; written as a table."""
    from ledgerlens.plans.scorecard import write_scorecard

    card = profiles.customer_scorecard(segmented_features(spark, root), tables.risk_scores(spark, root))
    return write_scorecard(spark, card)


def customer_profile_lookup(spark: SparkSession, root: str, customer_id: str = "C0000000000") -> DataFrame:
    """The scorecard row of one customer."""
    card = profiles.customer_scorecard(segmented_features(spark, root), tables.risk_scores(spark, root))
    return profiles.customer_lookup(card, customer_id)


# ---------------------------------------------------------- lifetime value


def clv_model(spark: SparkSession, root: str, model_id: str = lifetime.DEFAULT_CLV_MODEL) -> dict:
    return lifetime.load_clv_model(tables.clv_models(spark, root), model_id)


def clv_scores(spark: SparkSession, root: str, model_id: str = lifetime.DEFAULT_CLV_MODEL) -> DataFrame:
    """Predicted purchases, retention, expected spend and six-month CLV per customer."""
    summary = cashflow.purchase_summary_of(customer_totals(spark, root))
    return lifetime.clv_scores(summary, clv_model(spark, root, model_id))


def clv_undiscounted(spark: SparkSession, root: str, model_id: str = lifetime.DEFAULT_CLV_MODEL) -> DataFrame:
    """Legacy 180-day value on the span summary."""
    span = cashflow.span_summary_of(customer_totals(spark, root))
    return lifetime.clv_undiscounted(span, clv_model(spark, root, model_id))


def purchase_model_likelihood(spark: SparkSession, root: str, model_id: str = lifetime.DEFAULT_CLV_MODEL) -> DataFrame:
    """Per-customer log-likelihood of the saved purchase and spend models."""
    summary = cashflow.purchase_summary_of(customer_totals(spark, root))
    return lifetime.purchase_model_likelihood(summary, clv_model(spark, root, model_id))


def clv_leaderboard(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Top customers by lifetime value."""
    return lifetime.clv_leaderboard(clv_scores(spark, root), n)


def at_risk_customers(spark: SparkSession, root: str, threshold: float = 0.35) -> DataFrame:
    """Lowest-retention customers below a threshold, with the true total."""
    return lifetime.at_risk_customers(checkpointed(spark, clv_scores(spark, root)), threshold)


def clv_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline lifetime-value figures with an exact median."""
    return lifetime.clv_kpis(checkpointed(spark, clv_scores(spark, root)))


def clv_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of CLV and retention."""
    return lifetime.clv_quantiles_approx(clv_scores(spark, root))


def features_with_clv(spark: SparkSession, root: str) -> DataFrame:
    """Customer features with retention and CLV attached."""
    totals = customer_totals(spark, root)
    scored = lifetime.clv_scores(cashflow.purchase_summary_of(totals), clv_model(spark, root))
    return lifetime.features_with_clv(customer_features(spark, root, totals), scored)


def clv_with_segment(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value scores with each customer's segment."""
    totals = customer_totals(spark, root)
    scored = lifetime.clv_scores(cashflow.purchase_summary_of(totals), clv_model(spark, root))
    return lifetime.clv_with_segment(scored, segmented_features(spark, root, totals=totals))


def clv_backtest(spark: SparkSession, root: str, model_id: str = "clv-2024q2") -> DataFrame:
    """A saved model's predictions against what customers did after its last training date."""
    cutoff = lifetime.fitted_through(tables.clv_models(spark, root), model_id)
    summary = checkpointed(spark, cashflow.holdout_summary(current_ledger(spark, root), cutoff))
    return lifetime.clv_backtest(summary, clv_model(spark, root, model_id), cutoff)


# ------------------------------------------------------------ tree models


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 17-column model matrix with the label, one row per customer with income."""
    return trees.model_matrix(segmented_features(spark, root))


def tree_model(spark: SparkSession, root: str, model_id: str = trees.DEFAULT_TREE_MODEL):
    return trees.load_tree_model(tables.tree_models(spark, root), model_id)


def tree_model_predict(spark: SparkSession, root: str, model_id: str = trees.DEFAULT_TREE_MODEL) -> DataFrame:
    """Margin, P(default) and class from a saved boosted-tree model."""
    return trees.tree_model_predict(model_matrix(spark, root), tree_model(spark, root, model_id))


def feature_importance(spark: SparkSession, root: str, model_id: str = trees.DEFAULT_TREE_MODEL) -> DataFrame:
    """Normalised gain importance of each model-matrix feature."""
    return trees.feature_importance(tables.tree_models(spark, root), model_id)


def shap_wide(spark: SparkSession, root: str, model_id: str = trees.DEFAULT_TREE_MODEL) -> DataFrame:
    return trees.shap_wide(model_matrix(spark, root), tree_model(spark, root, model_id))


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact TreeSHAP attribution per customer and feature."""
    return trees.shap_values(shap_wide(spark, root))


def mean_abs_shap(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen features with the largest mean absolute attribution."""
    return trees.mean_abs_shap(trees.shap_values(shap_wide(spark, root)))


def shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Values and attributions of the top-ranked features for every customer."""
    values = trees.shap_values(checkpointed(spark, shap_wide(spark, root)))
    return trees.shap_summary(values, trees.mean_abs_shap(values))


def top_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's three most influential features."""
    return trees.top_reasons(shap_wide(spark, root))


def decision_explanations(spark: SparkSession, root: str) -> DataFrame:
    """One-sentence explanation of each customer's decision."""
    return trees.decision_explanations(shap_wide(spark, root))


# ------------------------------------------------------------------- fits


def bgnbd_fit(spark: SparkSession, root: str) -> DataFrame:
    """Penalised maximum-likelihood BG/NBD parameters; saved as a model row."""
    from ledgerlens.plans import clv

    summary = cashflow.purchase_summary_of(customer_totals(spark, root))
    shared_dir(spark)
    fit = fitting.fit_purchase_model(fitting.purchase_fit_input(summary).checkpoint(eager=True))
    clv.save_model_row(spark, clv.ClvFits(fit, None), None)
    return clv.purchase_fit_row(spark, fit)


def gamma_gamma_fit(spark: SparkSession, root: str) -> DataFrame:
    """Penalised maximum-likelihood Gamma-Gamma parameters on returning customers; saved as a model row."""
    from ledgerlens.plans import clv

    summary = cashflow.purchase_summary_of(customer_totals(spark, root))
    shared_dir(spark)
    returning = fitting.spend_fit_input(summary).checkpoint(eager=True)
    fit = fitting.fit_spend_model(returning) if returning.limit(1).count() else None
    if fit is not None:
        clv.save_model_row(spark, clv.ClvFits(None, fit), None)
    return clv.spend_fit_row(spark, fit)


def clv_build(spark: SparkSession, root: str) -> DataFrame:
    """Fit both lifetime-value models and write every customer's scores."""
    from ledgerlens.plans.clv import clv_build as build

    return build(spark, customer_totals(spark, root))


# ------------------------------------------------------------- clustering


def segment_build(spark: SparkSession, root: str) -> DataFrame:
    """Fit three k-means segments, save the model and write the assignment."""
    from ledgerlens.plans.segments import segment_build as build

    return build(spark, customer_features(spark, root))


def segment_drift(spark: SparkSession, root: str, model_id: str = segments.DEFAULT_SEGMENT_MODEL) -> DataFrame:
    """Whether each customer's saved and freshly built segment agree; writes the transition matrix."""
    from ledgerlens.plans.segments import segment_drift as compare

    model = segments.load_segment_model(tables.segment_models(spark, root), model_id)
    return compare(spark, customer_features(spark, root), model)


def feature_pca(spark: SparkSession, root: str) -> DataFrame:
    """Projections on the top three principal components of the standardised features."""
    return clustering.pca_projection(checkpointed(spark, feature_standardize(spark, root)))


def segment_confidence_gmm(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian-mixture confidence per customer."""
    shared_dir(spark)
    return clustering.gmm_confidence(feature_standardize(spark, root))


def silhouette_points(spark: SparkSession, root: str) -> DataFrame:
    segmented = segmented_features(spark, root)
    z = segments.standardize(segmented)
    points = z.select("customer_id", F.array(*[F.col(c) for c in cashflow.FEATURE_COLUMNS]).alias("z"))
    return points.join(segmented.select("customer_id", "cluster"), "customer_id")


def segment_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean silhouette of the saved segmentation's partition."""
    return clustering.silhouette_exact(checkpointed(spark, silhouette_points(spark, root)))


def segment_silhouette_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Sampled mean silhouette for large customer counts."""
    return clustering.silhouette_sampled(checkpointed(spark, silhouette_points(spark, root)))


# ------------------------------------------------------------- training


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible stratified 80/20 split of labelled customers."""
    labelled = model_matrix(spark, root).where(F.col("loan_default").isNotNull())
    return training.train_test_split(labelled)


def credit_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Train the default model with hold-out and oversampling; score the hold-out."""
    from ledgerlens.plans.credit import credit_model_build as build

    return build(spark, model_matrix(spark, root))


def credit_model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Score every labelled customer with a default model that never saw them."""
    from ledgerlens.plans.credit import credit_model_cross_validation as validate

    return validate(spark, model_matrix(spark, root))


# ------------------------------------------------------ incremental builds


def ledger_merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """Merge load batches in ascending order into a persisted ledger table."""
    from ledgerlens.plans.merge import ledger_merge_batches as merge

    return merge(spark, tables.ledger_rows(spark, root))


def incremental_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build features on the first half of the batches, merge the rest, refresh."""
    from ledgerlens.plans import merge

    rows = tables.ledger_rows(spark, root)
    batches = merge.batch_ids(rows)
    table = merge.LedgerTable(spark, new_run_dir(spark, "ledger_table"))
    features = merge.FeatureTable(spark, new_run_dir(spark, "features_table"))
    borrowers = tables.borrowers(spark, root)
    merge.merge_batches(table, rows, batches[: (len(batches) + 1) // 2])
    merge.refresh_features(spark, table, borrowers, features)
    merge.merge_batches(table, rows, batches)
    return merge.refresh_features(spark, table, borrowers, features)


# -------------------------------------------------------------- streaming


def ledger_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into an upserted current-ledger table."""
    from ledgerlens.streaming.ledger import stream_ledger

    return stream_ledger(spark, tables.table_path(root, "ledger_rows"), new_run_dir(spark, "ledger_stream")).current()


def streaming_monthly_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals kept up to date from the streamed feed."""
    from ledgerlens.streaming.ledger import stream_monthly_cash_flow

    return stream_monthly_cash_flow(spark, tables.table_path(root, "ledger_rows"), new_run_dir(spark, "monthly_stream"))


def streaming_score_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for every score as scores arrive, one row per score_id."""
    from ledgerlens.streaming.scores import stream_score_decisions

    return stream_score_decisions(spark, tables.table_path(root, "risk_scores"), new_run_dir(spark, "score_stream"))


def streaming_fairness_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Fairness audit and alerts maintained as scores arrive."""
    from ledgerlens.streaming.scores import stream_fairness_monitor

    return stream_fairness_monitor(
        spark, tables.table_path(root, "risk_scores"), tables.borrowers(spark, root), new_run_dir(spark, "fairness_stream")
    )


# ------------------------------------------------------------ whole builds


def ledger_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the current ledger as ordered header CSV; returns the files read back."""
    from ledgerlens.sources.export import export_ledger_csv, read_ledger_csv

    folder = new_run_dir(spark, "ledger_csv")
    export_ledger_csv(current_ledger(spark, root), folder)
    return read_ledger_csv(spark, folder)


def portfolio_build(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline from the raw feed to one scored row per customer."""
    from ledgerlens.plans.portfolio import portfolio_build as build

    return build(spark, tables.ledger_rows(spark, root), tables.borrowers(spark, root), tables.risk_scores(spark, root))


def credit_model_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Train the default model and explain every customer's score with it."""
    from ledgerlens.plans.credit import credit_model_explanations as explain

    return explain(spark, model_matrix(spark, root))
