-- Reads a query named "inputs" with id, feature and value, and scales each value for every registered model.
SELECT *, (if(isfinite(value), value, fill) - mean) / scale AS z
FROM inputs JOIN {{registered_features}} ON lower(name) = lower(feature)
