SELECT run_id, model_name, model_version, model_alias, model_kind, intercept,
       generate_subscripts(features, 1)::INT AS position, unnest(features, recursive := true)
FROM model_registry
