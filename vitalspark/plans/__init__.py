"""Jobs over a folder of input tables.

Every public job takes ``(spark, tables_dir)`` and returns its result as a
DataFrame.  Jobs that own output layers write them below
:func:`vitalspark.session.output_root` and return what they wrote, read back.
"""
