-- uses: global_importance
SELECT * FROM global_importance WHERE importance_rank <= 10
