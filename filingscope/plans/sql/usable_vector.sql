-- Whether a vector holds exactly 64 finite numbers.
coalesce(len(<1>) = 64 AND len(list_filter(<1>, lambda element: isfinite(element))) = 64, false)
