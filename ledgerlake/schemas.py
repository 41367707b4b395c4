"""Column names, keys and table schemas.

Stored columns keep the Portuguese names of the published filings. The constants below provide
English aliases for the most frequently used ones.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPANY = "cnpj_cia"
COMPANY_NAME = "denom_cia"
SECTOR = "setor_ativ"
DATE = "dt_refer"
YEAR = "dt_refer_ano"
VERSION = "versao"
SOURCE_TABLE = "_origem_tabela"
STATEMENT = "grupo_dfp_tratado"
CODE = "cd_conta"
LABEL = "ds_conta"
REPORTED_LABEL = "ds_conta_reportada"
AMOUNT = "vl_conta_tratado"
STATUS = "status_math"
IS_LEAF = "is_leaf"
REBUILT = "flag_reconstrucao"
RENAMED = "flag_normalizacao"
LOADED_AT = "metadata_data_carga"
SOURCE_FILE = "metadata_arquivo_origem"

PERIOD_KEY = (COMPANY, DATE)
FILING = (COMPANY, DATE, VERSION)
ACCOUNT_KEY = (COMPANY, DATE, VERSION, CODE)
SOURCE_PERIOD_KEY = (SOURCE_TABLE, COMPANY, DATE)
SOURCE_FILING_KEY = (SOURCE_TABLE, COMPANY, DATE, VERSION)
NAMED_PERIOD_KEY = (COMPANY, COMPANY_NAME, DATE)
LINEAGE_COLUMNS = (LOADED_AT, SOURCE_FILE)

# Sort order within each stored file, which enables data skipping for lookups by company.
LINE_ORDER = (*PERIOD_KEY, CODE)

AMOUNT_TYPE = DecimalType(28, 10)
TOTAL_TYPE = DecimalType(38, 10)


def _layout(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or (name, type) pairs. The default type is string."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


LANDED_FILES_SCHEMA = _layout(
    ("file_id", LongType()),
    "folder",
    "file_name",
    ("modified_at", TimestampNTZType()),
    ("size_bytes", LongType()),
    ("content", BinaryType()),
)

DELIVERIES_SCHEMA = _layout(
    "archive",
    "dataset",
    ("ref_year", IntegerType()),
    ("file_id", LongType()),
    ("modified_at", TimestampNTZType()),
)

LOAD_LOG_SCHEMA = _layout(
    ("log_id", LongType()),
    ("data_execucao", TimestampNTZType()),
    "archive",
    "event",
    "nivel_log",
    ("ano_referencia", IntegerType()),
    "arquivo_origem",
    "tabela_destino",
    ("row_count", LongType()),
    "mensagem",
    ("schema_drift_detectado", BooleanType()),
    ("file_id", LongType()),
    ("modified_at", TimestampNTZType()),
)

REGISTRY_COLUMNS = (
    COMPANY,
    "denom_social",
    "sit",
    "tp_merc",
    "sit_emissor",
    SECTOR,
    "uf",
    "controle_acionario",
    "categ_reg",
)

REGISTRY_SCHEMA = _layout(*REGISTRY_COLUMNS, *LINEAGE_COLUMNS)

RAW_STATEMENT_SCHEMA = _layout(
    COMPANY,
    DATE,
    VERSION,
    COMPANY_NAME,
    "cd_cvm",
    "grupo_dfp",
    "moeda",
    "escala_moeda",
    "ordem_exerc",
    "dt_fim_exerc",
    CODE,
    LABEL,
    "vl_conta",
    "st_conta_fixa",
    "coluna_df",
    *LINEAGE_COLUMNS,
)

CONSOLIDATED_SCHEMA = _layout(
    COMPANY,
    DATE,
    ("dt_refer_tratado", DateType()),
    (YEAR, IntegerType()),
    VERSION,
    COMPANY_NAME,
    "cd_cvm",
    "grupo_dfp",
    STATEMENT,
    "moeda",
    "escala_moeda",
    "ordem_exerc",
    "dt_fim_exerc",
    ("dt_fim_exerc_tratado", DateType()),
    ("dt_fim_exerc_ano", IntegerType()),
    CODE,
    ("cd_conta_qtd_digitos", IntegerType()),
    LABEL,
    "vl_conta",
    (AMOUNT, AMOUNT_TYPE),
    "st_conta_fixa",
    SOURCE_TABLE,
    (IS_LEAF, BooleanType()),
)

CURATED_SCHEMA = _layout(
    COMPANY,
    SECTOR,
    DATE,
    ("dt_refer_tratado", DateType()),
    (YEAR, IntegerType()),
    VERSION,
    COMPANY_NAME,
    "cd_cvm",
    STATEMENT,
    ("dt_fim_exerc_tratado", DateType()),
    ("dt_fim_exerc_ano", IntegerType()),
    CODE,
    ("cd_conta_qtd_digitos", IntegerType()),
    LABEL,
    REPORTED_LABEL,
    (RENAMED, BooleanType()),
    (REBUILT, BooleanType()),
    STATUS,
    "conta_nome_completo",
    (AMOUNT, AMOUNT_TYPE),
    "st_conta_fixa",
    "st_conta_fixa_reportada",
    (IS_LEAF, BooleanType()),
    "ds_nivel_1",
    "ds_nivel_2",
    "ds_nivel_3",
    "ds_nivel_4",
    "ds_nivel_5",
    SOURCE_TABLE,
)
