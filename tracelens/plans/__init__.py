"""The analyses, one module per subject.

Every module offers pure DataFrame functions (no action is triggered) and
``*_job(spark, root, fmt)`` entry points that read the trace tables under a
root folder, plus reference SQL constants that state the result where SQL can.
"""
