"""Machine learning models trained on historical warehouse data.

A prediction job trains only on data from before its cut-off, which is ``held_out_months`` complete
months before today. It returns the actual outcome alongside each prediction, so accuracy can be
evaluated directly from the result.
"""
