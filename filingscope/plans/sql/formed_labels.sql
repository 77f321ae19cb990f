SELECT *, @canonical_form(value) AS form FROM ground_truth
