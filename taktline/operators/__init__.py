"""DataFrame transformations that turn raw tabs into OEE reports.

Several accept ``by``: extra grouping and join keys that separate independent views of the data,
such as snapshots of the tabs at different times.
"""
