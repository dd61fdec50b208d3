"""DuckDB SQL reference implementations of the scoring and evaluation queries."""

from cardsieve.plans.inputs_sql import (
    ALL_MODELS,
    TRUE_POSITIVE_COUNT,
    CURRENT_MODEL,
    DAY_NO,
    FALSE_POSITIVE_COUNT,
    FEATURE_SELECT_LIST,
    FRAUD_COUNT,
    LEGITIMATE_COUNT,
    HOUR_NO,
    HAS_VALID_KEY,
    LABEL_GROUP,
    LABELLED,
    FALSE_NEGATIVE_COUNT,
    SCORED_HISTORY,
    SCORED_LABELLED,
    count_where,
    sum_amount_where,
    ratio,
    scored,
    visited_nodes,
)

SCORE_TRANSACTIONS = f"""
SELECT txn_id, txn_time, amount, clazz, fraud_votes, fraud_probability, prediction FROM {SCORED_HISTORY}
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT model_id, clazz,
           rank() OVER (PARTITION BY model_id ORDER BY fraud_probability)
               + (count(*) OVER (PARTITION BY model_id, fraud_probability) - 1) / 2 AS mean_rank
    FROM {scored(LABELLED, models=ALL_MODELS)}
)
SELECT model_id, {FRAUD_COUNT} AS frauds, {LEGITIMATE_COUNT} AS honest,
       {ratio("sum(mean_rank) FILTER (clazz = 1) - frauds * (frauds + 1) / 2", "frauds * honest")} AS auc
FROM forest_models LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""

ROC_AUC_CONFIDENCE = f"""
WITH placed AS (
    SELECT model_id, clazz,
           CASE WHEN clazz = 1 THEN sum(1 - clazz) OVER upwards - sum(1 - clazz) OVER tied / 2
                ELSE sum(clazz) OVER downwards - sum(clazz) OVER tied / 2 END
               / nullif(count(*) OVER model - count(*) OVER (PARTITION BY model_id, clazz), 0) AS placement
    FROM {scored(LABELLED, models=ALL_MODELS)}
    WINDOW model AS (PARTITION BY model_id), tied AS (PARTITION BY model_id, fraud_probability),
           upwards AS (PARTITION BY model_id ORDER BY fraud_probability),
           downwards AS (PARTITION BY model_id ORDER BY fraud_probability DESC)
), areas AS (
    SELECT model_id, {FRAUD_COUNT} AS frauds, {LEGITIMATE_COUNT} AS honest, avg(placement) FILTER (clazz = 1) AS auc,
           sqrt(var_samp(placement) FILTER (clazz = 1) / frauds + var_samp(placement) FILTER (clazz = 0) / honest)
               AS standard_error
    FROM forest_models LEFT JOIN placed USING (model_id) GROUP BY model_id
)
SELECT *, CASE WHEN standard_error >= 0 THEN greatest(auc - 1.959963984540054 * standard_error, 0) END AS auc_low,
       CASE WHEN standard_error >= 0 THEN least(auc + 1.959963984540054 * standard_error, 1) END AS auc_high
FROM areas
"""

AVERAGE_PRECISION = f"""
WITH shares AS (
    SELECT model_id, clazz, avg(clazz) OVER (PARTITION BY model_id ORDER BY fraud_probability DESC) AS fraud_share
    FROM {scored(LABELLED, models=ALL_MODELS)}
)
SELECT model_id, count(clazz) AS scored, {FRAUD_COUNT} AS frauds, avg(fraud_share) FILTER (clazz = 1) AS average_precision
FROM forest_models LEFT JOIN shares USING (model_id) GROUP BY model_id
"""

ROC_PR_CURVE = f"""
WITH points AS (
    SELECT DISTINCT dense_rank() OVER downwards AS point_no, fraud_probability,
           (sum(clazz) OVER downwards)::BIGINT AS caught, (sum(1 - clazz) OVER downwards)::BIGINT AS false_alarms
    FROM {SCORED_LABELLED} WINDOW downwards AS (ORDER BY fraud_probability DESC)
)
SELECT *, {ratio("caught", "max(caught) OVER ()")} AS fraud_recall,
       {ratio("false_alarms", "max(false_alarms) OVER ()")} AS false_alarm_rate,
       caught / (caught + false_alarms) AS alert_precision
FROM points
"""

REVIEW_BUDGET_CAPTURE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY fraud_probability DESC, txn_id) AS place, count(*) OVER () AS n
    FROM {SCORED_LABELLED}
)
SELECT budget_per_mille, count(place) AS reviewed, {FRAUD_COUNT} AS caught, {sum_amount_where("clazz = 1")} AS caught_amount,
       {ratio(FRAUD_COUNT, "(SELECT sum(clazz) FROM ranked)")} AS fraud_recall, min(fraud_probability) AS lowest_probability
FROM unnest([1, 5, 10, 20, 50, 100]) budgets(budget_per_mille)
LEFT JOIN ranked ON place <= ceil(n * budget_per_mille / 1000)
GROUP BY budget_per_mille
"""

CHEAPEST_THRESHOLD = f"""
WITH cutoffs AS (
    SELECT fraud_probability AS lowest_probability, count(*) OVER downwards AS n,
           (sum(clazz) OVER downwards)::BIGINT AS frauds,
           sum(CASE WHEN clazz = 1 AND isfinite(amount) THEN amount ELSE 0 END) OVER downwards AS money
    FROM {SCORED_LABELLED} WINDOW downwards AS (ORDER BY fraud_probability DESC)
)
SELECT review_cost, coalesce(money - review_cost * n, 0) AS net_saving, lowest_probability, coalesce(n, 0) AS reviewed,
       coalesce(frauds, 0) AS caught, coalesce(money, 0) AS caught_amount
FROM unnest([1, 5, 20, 50, 100]::DOUBLE[]) costs(review_cost) LEFT JOIN cutoffs ON money > review_cost * n
QUALIFY row_number() OVER (PARTITION BY review_cost ORDER BY net_saving DESC, lowest_probability DESC) = 1
"""

CONFUSION_BY_DAY = f"""
SELECT {DAY_NO} AS day_no, {TRUE_POSITIVE_COUNT} AS caught, {FALSE_POSITIVE_COUNT} AS false_alarms, {FALSE_NEGATIVE_COUNT} AS missed,
       {count_where("prediction = 0 AND clazz = 0")} AS cleared,
       {ratio("caught", "caught + false_alarms")} AS alert_precision,
       {ratio("caught", "caught + missed")} AS fraud_recall,
       {ratio("2 * caught", "2 * caught + false_alarms + missed")} AS f1
FROM {SCORED_LABELLED} WHERE isfinite(txn_time) GROUP BY day_no
"""

THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT *, (fraud_probability > pct / 100)::INTEGER AS prediction
    FROM (SELECT clazz, amount, fraud_probability, unnest(range(101)) AS pct FROM {SCORED_LABELLED})
)
SELECT pct::INTEGER AS threshold_pct, {TRUE_POSITIVE_COUNT} AS caught, {FALSE_POSITIVE_COUNT} AS false_alarms, {FALSE_NEGATIVE_COUNT} AS missed,
       {count_where("prediction = 0 AND clazz = 0")} AS cleared,
       {sum_amount_where("prediction = 0 AND clazz = 1")} AS missed_amount,
       {sum_amount_where("prediction = 1 AND clazz = 0")} AS false_alarm_amount
FROM range(101) thresholds(pct) LEFT JOIN trials USING (pct) GROUP BY pct
"""

SCORE_CALIBRATION = f"""
SELECT tenth::INTEGER AS bin_no, count(clazz) AS txns, {FRAUD_COUNT} AS frauds, avg(fraud_probability) AS avg_probability,
       {ratio("frauds", "txns")} AS fraud_rate, avg((fraud_probability - clazz) ** 2) AS brier
FROM range(10) tenths(tenth) LEFT JOIN {SCORED_LABELLED} ON tenth = least(floor(10 * fraud_probability), 9)
GROUP BY tenth
"""

FRAUD_LOSS_CUBE = f"""
WITH placed AS (
    SELECT *, (({HOUR_NO} % 24 + 24) % 24)::INTEGER AS clock,
           CASE WHEN amount < 10 THEN 'under_10' WHEN amount < 100 THEN 'under_100'
                WHEN amount < 1000 THEN 'under_1000' ELSE 'from_1000' END AS band
    FROM {SCORED_LABELLED} WHERE {HAS_VALID_KEY}
)
SELECT coalesce(clock, -1) AS hour_of_day, coalesce(band, 'all') AS amount_band, count(*) AS txns,
       {FRAUD_COUNT} AS frauds, {FALSE_NEGATIVE_COUNT} AS missed, {sum_amount_where("clazz = 1")} AS fraud_amount,
       {sum_amount_where("prediction = 0 AND clazz = 1")} AS missed_amount
FROM placed GROUP BY CUBE (clock, band)
"""

MODEL_COMPARISON = f"""
WITH by_model AS {scored("card_txns", models=ALL_MODELS)},
     newest AS (SELECT txn_id, fraud_probability AS p, prediction AS flag FROM by_model WHERE {CURRENT_MODEL})
SELECT model_id AS old_model_id, {LABEL_GROUP} AS label_group,
       {count_where("flag = 1 AND prediction = 1")} AS both_flag,
       {count_where("flag = 1 AND prediction = 0")} AS only_current,
       {count_where("flag = 0 AND prediction = 1")} AS only_old,
       {count_where("flag = 0 AND prediction = 0")} AS neither,
       avg(abs(p - fraud_probability)) AS avg_abs_change
FROM by_model JOIN newest USING (txn_id) WHERE NOT {CURRENT_MODEL} GROUP BY model_id, label_group
"""

ALERT_REASON_CODES = f"""
WITH flagged AS (SELECT * FROM {SCORED_HISTORY} WHERE prediction = 1),
     contributions AS (
         SELECT txn_id, via_feature,
                sum(credit) / (SELECT count(DISTINCT tree_no) FROM forest_nodes WHERE {CURRENT_MODEL}) AS contribution
         FROM {visited_nodes("flagged", "txn_id")} GROUP BY txn_id, via_feature
     )
SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, via_feature))::INTEGER AS reason_no,
       'v' || (via_feature + 1) AS feature, [{FEATURE_SELECT_LIST}][via_feature + 1] AS feature_value,
       contribution, fraud_probability
FROM contributions JOIN flagged USING (txn_id) WHERE contribution > 0 QUALIFY reason_no <= 3
"""

FOREST_NODE_REFRESH = f"""
WITH visits AS (SELECT tree_no, node_no, clazz FROM {visited_nodes(LABELLED, "txn_id, clazz")})
SELECT tree_no, node_no, count(clazz) AS txns, {FRAUD_COUNT} AS frauds, fraud_share AS old_share,
       coalesce(avg(clazz), fraud_share) AS new_share
FROM forest_nodes LEFT JOIN visits USING (tree_no, node_no) WHERE {CURRENT_MODEL}
GROUP BY tree_no, node_no, fraud_share
"""
