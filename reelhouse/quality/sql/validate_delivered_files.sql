WITH @csv FROM @file_results
