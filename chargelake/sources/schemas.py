"""Expected fields and declared types for each source extract.

Fields use their CRM names and follow the column order of the business tables. All are optional
except record ids, foreign keys to the parent extract, and fields used in scope filters. Building
the tables without those would silently drop rows.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

ASSET_FIELDS = """
    id name tipo__c productfamily country__c status accountid installator_pse__c om_pse__c
    asset_manager__c district__c product2id city__c address__c zip_code__c modelo_de_negocio__c
    description assetlevel price quantity contract_serv_value__c cost_om_expected__c installdate
    purchasedate lastmodifieddate contrato__c cpe__c cpe_custom_rollup__c createdbyid
    currencyisocode custo_de_equipamentos__c custo_de_instalacao__c equipment__c
    familia_de_produtos__c fornecido_por__c lastmodifiedbyid locationid manufacturedate
    margin_after_construction__c operational_assistant__c origin__c phase__c productcode
    productdescription project_cost__c quote__c realized_om_cost__c realized_om_value__c
    station_id__c usageenddate
""".split()

INCIDENT_FIELDS = """
    id casenumber assetid recordtypeid type status origin priority ownerid
    external_service_provider__c symptom__c incident_reason__c subject descricao_do_problema__c
    descricao_da_solucao__c custo__c createddate create_date__c closeddate closed_date__c
    data_de_intervencao__c lastmodifieddate asset_type__c case_reference_id__c createdbyid
    data_de_inicio_da_analise__c data_de_inicio_da_resolucao__c
    data_de_inicio_de_espera_por_feedback__c incident_type__c is_case_owner__c last_operator__c
    lastmodifiedbyid opened_date__c reportado_por__c sale_value__c solution_b2b__c
    tipo_de_resolucao__c
""".split()

WORK_ORDER_FIELDS = """
    id casenumber assetid parentid accountid type status origin priority ownerid
    external_service_provider__c technical_contact_pse__c subject descricao_do_problema__c
    descricao_da_solucao__c tipo_de_pedido_de_operacao__c custo__c valor__c
    intervention_duration__c create_date__c closeddate closed_date__c data_de_agendamento__c
    data_de_intervencao__c lastmodifieddate createddate resolution_date__c createdbyid
    lastmodifiedbyid description descricao_po__c planeamento_de_intervencao__c
    teve_intervencao_no_local__c last_operator__c reatribuido__c format_status__c
    status_pendente__c data_modificacao_estado__c contactid asset_type__c case_reference_id__c
    solution_b2b__c
""".split()

ACCOUNT_FIELDS = """
    id name nipc__c phone email__c segment__c cae__c ownerid gestor_de_servicos__c
    aux_nome_concelho__c aux_concelho__c county__c concelho__c distrito__c district__c address__c
    postal_code__c lastmodifieddate
""".split()

CONTROL_FIELDS = """
    id name asset__c construction__c source__c number_of_charging_stations__c localizacao__c
    installation_type__c nivel_tensao__c technical_observations__c isdeleted createddate
    lastmodifieddate systemmodstamp ownerid currencyisocode createdbyid lastmodifiedbyid product__c
    gestao_de_consumos__c interconnection_site__c interconnection_voltage_level__c
    mobi_e_connection__c number_of_equipment_installed_piee__c designacao_local_interligacao__c
    tre_opc__c ev_charge_connection__c responsibility_for_tre__c construction_name__c
    generate_template__c technical_control_template__c mobi_e_dpc_connection__c quote__c
    electric_mobility_type__c pod_production__c
""".split()

EQUIPMENT_FIELDS = """
    id name controlo_tecnico__c equipment_type__c id_mobi_e__c brand_and_model_name__c
    serial_number__c potencia_kw__c n_plugs__c warranty_years__c location__latitude__s
    location__longitude__s location__c observations__c createddate lastmodifieddate systemmodstamp
    currencyisocode recordtypeid createdbyid lastmodifiedbyid otherbrand__c model__c
    accessibility__c card_number__c gprs_iccid__c localization__c number_of_points__c
    fixation_type__c brandmodel__c material_code__c power_kw_matrix__c warranty_years_matrix__c
    exist_serial_number__c
""".split()

PLUG_FIELDS = """
    id name equipment__c plug_id__c point_id__c connector_type__c component_type__c
    current_type__c power_kw__c createddate createdbyid lastmodifieddate lastmodifiedbyid
    systemmodstamp
""".split()

CONSTRUCTION_FIELDS = """
    id name stage__c construction_current_status__c project_manager_team__c product2__c country__c
""".split()

CASE_FIELDS = list(dict.fromkeys(INCIDENT_FIELDS + WORK_ORDER_FIELDS))

_DOUBLE_FIELDS = """
    price quantity contract_serv_value__c cost_om_expected__c custo_de_equipamentos__c
    custo_de_instalacao__c margin_after_construction__c project_cost__c realized_om_cost__c
    realized_om_value__c custo__c valor__c sale_value__c number_of_charging_stations__c
    number_of_equipment_installed_piee__c n_plugs__c warranty_years__c location__latitude__s
    location__longitude__s number_of_points__c power_kw_matrix__c warranty_years_matrix__c
    power_kw__c
""".split()

_POSITION_TYPE = StructType(
    [StructField(axis, DoubleType()) for axis in ("latitude", "longitude")]
)

# Fields not listed here default to StringType, including dates and timestamps.
_FIELD_TYPES: dict[str, DataType] = {
    **dict.fromkeys(_DOUBLE_FIELDS, DoubleType()),
    **dict.fromkeys(("assetlevel", "change_id", "response_id"), LongType()),
    **dict.fromkeys(("isdeleted", "is_case_owner__c"), BooleanType()),
    **dict.fromkeys(("extracted_at", "fetched_at"), TimestampType()),
    **dict.fromkeys(("localizacao__c", "location__c"), _POSITION_TYPE),
    "batch_no": IntegerType(),
}


def _declare(fields: list[str], **overrides: DataType) -> StructType:
    types = _FIELD_TYPES | overrides
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in fields]
    )


EXTRACT_SCHEMAS = {
    "assets": _declare(ASSET_FIELDS),
    "service_cases": _declare(CASE_FIELDS),
    "case_changes": _declare(["change_id", "batch_no", "extracted_at", *CASE_FIELDS]),
    "accounts": _declare(ACCOUNT_FIELDS),
    "technical_controls": _declare(CONTROL_FIELDS),
    "equipment": _declare(EQUIPMENT_FIELDS),
    "plugs": _declare(PLUG_FIELDS),
    "constructions": _declare(CONSTRUCTION_FIELDS),
    "asset_lines": _declare(["ativo__c", "construction__c"]),
    "operational_controls": _declare(
        [
            "construction__c",
            "changeover_date_asset_management__c",
            "installation_power_date__c",
        ]
    ),
    "api_responses": _declare(["response_id", "fetched_at", "object_name", "body"]),
    "crm_labels": _declare(["id", "object_name", "name"]),
}

# File names for the later extract of stations and hardware. Both loads share all other tables.
INCREMENTAL_FILES = {
    name: f"{name}_later"
    for name in ("assets", "technical_controls", "equipment", "plugs")
}

# The objects returned by the query API, and their record schemas.
EQUIPMENT_OBJECT = "Equipment__c"
PLUG_OBJECT = "Plug__c"
RECORD_SCHEMAS = {
    EQUIPMENT_OBJECT: _declare(
        """
        id name controlo_tecnico__c equipment_type__c id_mobi_e__c serial_number__c
        exist_serial_number__c potencia_kw__c n_plugs__c warranty_years__c location__c
        accessibility__c lastmodifieddate
        """.split(),
        location__c=VariantType(),
        accessibility__c=VariantType(),
    ),
    PLUG_OBJECT: _declare("""
        id name equipment__c plug_id__c point_id__c connector_type__c component_type__c
        power_kw__c lastmodifieddate
        """.split()),
}

# The source object for each extract, and the lookup objects unioned into ``crm_labels``.
EXTRACT_OBJECTS = {
    "assets": "Asset",
    "service_cases": "Case",
    "accounts": "Account",
    "technical_controls": "Technical_Control__c",
    "equipment": EQUIPMENT_OBJECT,
    "plugs": PLUG_OBJECT,
    "constructions": "Construction__c",
    "asset_lines": "Asset_Line__c",
    "operational_controls": "Operational_Control__c",
}
LABEL_OBJECTS = (
    "Distrito__c",
    "User",
    "Group",
    "Contact",
    "RecordType",
    "Symptom_Catalog__c",
    "Incident_Catalog__c",
    "CAE__c",
    "Product2",
)

# Fields whose JSON type (string, number or boolean) varies between records.
MIXED_FIELDS = ("potencia_kw__c", "exist_serial_number__c")
