WITH dimensions(dq_dimension, names) AS (VALUES
    ('Completeness', ['to_exist', 'values_to_not_be_null']),
    ('Uniqueness', [
        'values_to_be_unique', 'proportion_of_unique_values_to_be_between', 'distinct_values_to_be_in_set'
    ]),
    ('Validity', [
        'values_to_be_in_type_list', 'values_to_be_in_set', 'most_common_value_to_be_in_set',
        'value_lengths_to_be_between', 'values_to_be_between', 'min_to_be_between', 'max_to_be_between',
        'mean_to_be_between', 'sum_to_be_between', 'quantile_values_to_be_between', 'stdev_to_be_between'
    ]),
    ('Accuracy', [
        'values_to_match_regex', 'values_to_not_match_regex', 'values_to_be_dateutil_parseable',
        'value_z_scores_to_be_less_than', 'kl_divergence_to_be_less_than',
        'bootstrapped_ks_test_p_value_to_be_greater_than'
    ]),
    ('Consistency', ['values_to_be_increasing', 'values_to_be_decreasing'])
)
SELECT rule, dq_dimension, count(spec_id) AS spec_count
FROM (SELECT 'expect_column_' || unnest(names) AS rule, dq_dimension FROM dimensions) LEFT JOIN rule_specs USING (rule)
GROUP BY ALL
