"""The warehouse's views and marts.

Each module holds plain DataFrame functions, declares what they read, and offers one job per model. A job
takes a session and the folder of the sources; a mart's job also publishes the mart and returns its table.
"""
