"""Change data capture (CDC) jobs for the inserts, updates and deletes that arrive after a full load.

Jobs that maintain a warehouse table operate on its current contents. They bootstrap the table from
the full feeds only if it does not exist in the environment.
"""
