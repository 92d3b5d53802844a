"""Reports and analytics. Each public function returns a lazy DataFrame.

Functions named ``*_query`` take ``(spark, root)``, read the input tables under
``root`` and apply the plan with its default parameters.
"""
