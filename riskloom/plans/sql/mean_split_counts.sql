SELECT feature, avg(len(list_filter(nodes, lambda node: node.feature = feature))) AS mean_importance
FROM (SELECT unnest(features).name AS feature, nodes FROM model_registry WHERE model_kind = 'boosted')
GROUP BY feature
